"""Document keys and class labels, derived from ``/``-separated file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_SUFFIX = ".txt"
_MAX_FOLDER_NAME_BYTES = 240


def file_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def folder_label(path: Column | str) -> Column:
    """Return a file's class label: its lower-cased parent folder, or ``''`` if it has none."""
    return F.lower(F.split_part(path, F.lit("/"), F.lit(-2)))


def to_folder_name(label: Column) -> Column:
    """Return a unique folder name: the label, hashed if it has a NUL or is too long when escaped."""
    num_escapes = F.regexp_count(label, F.lit(r"[\p{Punct}\p{Cntrl}]"))
    is_valid = (
        F.octet_length(label) + 2 * num_escapes <= _MAX_FOLDER_NAME_BYTES
    ) & ~label.contains("\x00")
    # Labels are lower-cased, so the upper-case "-H" prevents collisions with them.
    hashed_name = F.concat(
        F.regexp_extract(label, r"\A\w{0,40}", 0), F.lit("-H"), F.sha2(label, 256)
    )
    return F.when(is_valid, label).otherwise(hashed_name)


def doc_key(path: Column | str) -> Column:
    """The document a file belongs to: ``wire/Sport/001.txt`` gives ``sport.001``."""
    name = F.replace(file_name(path), F.lit(TEXT_SUFFIX), F.lit(""))
    return F.concat(folder_label(path), F.lit("."), name)


def doc_class(doc: Column | str) -> Column:
    """Return a document key's class: the part before the first dot, or the whole key if none."""
    return F.substring_index(doc, ".", 1)


def is_text_file(path: Column | str) -> Column:
    """Check whether a path ends in ``.txt``, which makes the file eligible for cleaning."""
    return F.endswith(path, F.lit(TEXT_SUFFIX))
