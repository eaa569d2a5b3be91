"""Porter stemming as a Spark expression.

Implements the rules of M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980,
without later revisions. Words under three characters are left unchanged, and characters outside
a-z count as consonants.

Each step rewrites the whole text at once, so stemming needs neither a row per token nor a shuffle.
The steps operate on reversed text: a suffix then starts right after a space, and the condition on
the preceding stem becomes a lookahead, which unlike a lookbehind may have any length.
"""

from collections.abc import Iterable, Mapping
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes and their replacements in steps 1a, 2 and 3 of the paper.
STEP_1A_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
# Suffixes that step 4 of the paper removes; "ion" is removed only after s or t.
STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()

# Words never contain whitespace, so these characters are safe to use as markers.
_CONSONANT_Y_MARKER = "\t"
_SHORT_WORD_MARKER = "\n"
_STRIPPED_MARKER = "\r"

_BOUNDARY_CHARS = f" {_SHORT_WORD_MARKER}{_STRIPPED_MARKER}"
_LETTER = f"[^{_BOUNDARY_CHARS}]"
_VOWEL = "[aeiouy]"
_CONSONANT = f"[^aeiouy{_BOUNDARY_CHARS}]"

# Conditions on a reversed stem. In the paper's notation: *v*, m > 0, m > 1 and (m = 1 and *o).
_HAS_VOWEL = f"{_CONSONANT}*+{_VOWEL}"
_MEASURE_ABOVE_0 = f"{_VOWEL}*+{_CONSONANT}++{_VOWEL}"
_MEASURE_ABOVE_1 = _MEASURE_ABOVE_0 * 2
_SHORT_SYLLABLE = (
    f"(?![wx{_CONSONANT_Y_MARKER}]){_CONSONANT}{_VOWEL}{_CONSONANT}++(?!{_LETTER})"
)


def stem_words(text: Column | str) -> Column:
    """Stem a single word, or every word of a text whose only whitespace is single spaces."""
    # A y is a consonant at the start of a word or after a vowel, which may itself be a y.
    marked = F.regexp_replace(
        text, "y(?:(?<![^ aeiou]y)|(y))", f"$1{_CONSONANT_Y_MARKER}"
    )
    reversed_text = F.concat(F.lit(" "), F.reverse(marked))
    reversed_text = F.regexp_replace(
        reversed_text, f" (?!{_LETTER}{{3}})", _SHORT_WORD_MARKER
    )

    reversed_text = _apply_steps_3_to_5(_apply_step_2(_apply_step_1(reversed_text)))

    reversed_text = _replace(
        _replace(reversed_text, _SHORT_WORD_MARKER, " "), _CONSONANT_Y_MARKER, "y"
    )
    return F.reverse(F.ltrim(reversed_text))


def _apply_step_1(text: Column) -> Column:
    """Handle plurals, -eed, -ed and -ing, and a final y."""
    text = _strip_suffixes_in_order(
        text, _cut(STEP_1A_SUFFIXES), _cut({"eed": "ee"}, _MEASURE_ABOVE_0)
    )
    ed_or_ing = _cut({"ed": "", "ing": ""}, _HAS_VOWEL)
    text = F.regexp_replace(
        text, f" (?!{_longest_suffix_pattern(['eed'])}){ed_or_ing}", _STRIPPED_MARKER
    )

    needs_final_e = f"{_longest_suffix_pattern(['at', 'bl', 'iz'])}|{_SHORT_SYLLABLE}"
    text = F.regexp_replace(text, f"{_STRIPPED_MARKER}(?={needs_final_e})", " e")
    doubled_consonant = rf"(?![lsz])({_CONSONANT})(?=\1)"
    text = F.regexp_replace(text, f"{_STRIPPED_MARKER}(?:{doubled_consonant})?", " ")
    return F.regexp_replace(text, f" [y{_CONSONANT_Y_MARKER}](?={_HAS_VOWEL})", " i")


def _apply_step_2(text: Column) -> Column:
    """Replace double suffixes. The prefix left after stripping one identifies its replacement."""
    text = F.regexp_replace(
        text, f" {_cut(STEP_2_SUFFIXES, _MEASURE_ABOVE_0)}", _STRIPPED_MARKER
    )
    replacements = {commonprefix(rule): rule[1] for rule in STEP_2_SUFFIXES.items()}
    for prefix, replacement in replacements.items():
        if prefix != replacement:
            text = _replace(
                text, _STRIPPED_MARKER + prefix[::-1], " " + replacement[::-1]
            )
    return _replace(text, _STRIPPED_MARKER, " ")


def _apply_steps_3_to_5(text: Column) -> Column:
    """Strip the suffixes of steps 3 and 4, then a final e and one l of a final ll."""
    return _strip_suffixes_in_order(
        text,
        _cut(STEP_3_SUFFIXES, _MEASURE_ABOVE_0),
        f"(?!{_longest_suffix_pattern(['ion'])}[^st])"
        + _cut(dict.fromkeys(STEP_4_SUFFIXES, ""), _MEASURE_ABOVE_1),
        f"e(?={_MEASURE_ABOVE_0})(?!{_SHORT_SYLLABLE})",
        f"l(?=l)(?={_MEASURE_ABOVE_1})",
    )


def _cut(rules: Mapping[str, str], condition: str = "") -> str:
    """Build a regex for the part of the longest suffix to strip if the stem meets ``condition``."""
    alternatives = []
    for suffix in sorted(rules, key=len, reverse=True):
        prefix = commonprefix([suffix, rules[suffix]])
        alternatives.append(f"{suffix.removeprefix(prefix)[::-1]}(?={prefix[::-1]})")
    return (
        f"(?={_longest_suffix_pattern(rules)}{condition})(?>{'|'.join(alternatives)})"
    )


def _strip_suffixes_in_order(text: Column, *patterns: str) -> Column:
    """Strip several suffix patterns in one scan, applying each to the previous one's result."""
    optional_groups = "".join(f"(?:{pattern})?+" for pattern in patterns)
    return F.regexp_replace(text, f" {optional_groups}(?<! )", " ")


def _longest_suffix_pattern(suffixes: Iterable[str]) -> str:
    """Build a regex that matches the longest reversed suffix without backtracking."""
    reversed_suffixes = [
        suffix[::-1] for suffix in sorted(suffixes, key=len, reverse=True)
    ]
    return f"(?>{'|'.join(reversed_suffixes)})"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
