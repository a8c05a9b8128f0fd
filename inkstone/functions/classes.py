"""The 39-class glyph dictionary, its alias, decoding to symbols and file-safe names.

Labels follow a fixed order rather than the data, so the same folder always gets the same label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class symbols in label order: A-Z are 0-25, 1-9 are 26-34, then @ 35, # 36, $ 37, & 38.
SYMBOLS = list("ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789") + ["@", "#", "$", "&"]

# Folder names that are aliases of a class: the digit 0 stands for the letter O (label 14).
ALIASES = {"0": "O"}

# Replacements that make a symbol safe in a file name.
FILE_SAFE = {"@": "at", "#": "hash", "$": "dollar", "&": "and"}

NUM_CLASSES = len(SYMBOLS)


def folder_label(folder: Column) -> Column:
    """Label of an exact folder name, or null when the folder is not a class (case, spaces and Unicode matter)."""
    mapping = {s: i for i, s in enumerate(SYMBOLS)}
    mapping.update({alias: SYMBOLS.index(target) for alias, target in ALIASES.items()})
    pairs = []
    for name, label in mapping.items():
        pairs += [F.lit(name), F.lit(label)]
    return F.element_at(F.create_map(*pairs), folder)


def symbol_of(label: Column) -> Column:
    """Canonical symbol of a label 0-38 (14 gives O, never the alias); null outside the range."""
    return F.when((label >= 0) & (label < NUM_CLASSES), F.element_at(F.array(*[F.lit(s) for s in SYMBOLS]), label + 1))


def file_safe(symbol: Column) -> Column:
    """Symbol with @ # $ & spelled out, for use in file names."""
    out = symbol
    for char, word in FILE_SAFE.items():
        out = F.replace(out, F.lit(char), F.lit(word))
    return out
