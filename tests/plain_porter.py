"""Pure-Python Porter (1980) stemmer, used as the reference for the Spark expression."""

STEP_1A = "sses:ss ies:i ss:ss s:"
STEP_2 = """ational:ate tional:tion enci:ence anci:ance izer:ize abli:able alli:al entli:ent eli:e
    ousli:ous ization:ize ation:ate ator:ate alism:al iveness:ive fulness:ful ousness:ous aliti:al
    iviti:ive biliti:ble"""
STEP_3 = "icate:ic ative: alize:al iciti:ic ical:ic ful: ness:"
STEP_4 = """al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ion: ou: ism: ate: iti: ous:
    ive: ize:"""


def shape(word):
    cv_pattern = ""
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and cv_pattern.endswith("c"))
        cv_pattern += "v" if is_vowel else "c"
    return cv_pattern


def measure(word):
    return shape(word).count("vc")


def ends_cvc(word):
    return shape(word).endswith("cvc") and word[-1] not in "wxy"


def apply_longest_rule(word, rules, condition):
    pairs = [rule.split(":") for rule in rules.split()]
    matches = [pair for pair in pairs if word.endswith(pair[0])]
    if not matches:
        return word
    suffix, replacement = max(matches, key=lambda pair: len(pair[0]))
    base = word.removesuffix(suffix)
    return base + replacement if condition(base, suffix) else word


def step_1b(word):
    if word.endswith("eed"):
        return word[:-1] if measure(word[:-3]) > 0 else word
    base = apply_longest_rule(word, "ed: ing:", lambda base, _: "v" in shape(base))
    if base == word:
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if shape(base).endswith("cc") and base[-1] == base[-2] and base[-1] not in "lsz":
        return base[:-1]
    return base + "e" if measure(base) == 1 and ends_cvc(base) else base


def may_lose(base, suffix):
    return measure(base) > 1 and (suffix != "ion" or base.endswith(("s", "t")))


def may_lose_e(base, _):
    return measure(base) > 1 or (measure(base) == 1 and not ends_cvc(base))


def stem(word):
    if len(word) < 3:
        return word
    word = step_1b(apply_longest_rule(word, STEP_1A, lambda *_: True))
    word = apply_longest_rule(word, "y:i", lambda base, _: "v" in shape(base))
    word = apply_longest_rule(word, STEP_2, lambda base, _: measure(base) > 0)
    word = apply_longest_rule(word, STEP_3, lambda base, _: measure(base) > 0)
    word = apply_longest_rule(word, STEP_4, may_lose)
    word = apply_longest_rule(word, "e:", may_lose_e)
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word
