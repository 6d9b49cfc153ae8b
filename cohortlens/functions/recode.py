"""Recoding of categories: ordered rules, level lists and collapses.

The study's rule tables are written here as plain data, in the order in which
they are tried; each helper turns such a table into one chained ``F.when``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared categorical levels, baseline level first.  Values outside a list
# are treated as missing by the descriptive tables and the models.
LEVELS: dict[str, list[str]] = {
    "ch_status": ["NO", "CH"],
    "sex": ["MALE", "FEMALE"],
    "new_race": ["White", "Black", "Other"],
    "new_ethnicity": ["Non-Hispanic", "Hispanic"],
    "smoking": ["Never", "Ever"],
    "treatment_status": ["before", "after start"],
    "hiv_status": ["negative", "positive"],
    "clinical_stage": ["I-II", "III-IV"],
}

# Raw registry smoking abstracts grouped into Never / Ever.
REGISTRY_SMOKING_RULES: list[tuple[Sequence[str], str]] = [
    (["Current smoker", "Former smoker"], "Ever"),
    (["Never smoker"], "Never"),
]

# Roman TNM stage from raw stage text: first rule whose substring occurs wins,
# after the unknown marker is removed.
STAGE_UNKNOWN = "99 UNK"
TNM_ROMAN_RULES: list[tuple[Sequence[str], str]] = [
    (["1"], "I"),
    (["2"], "II"),
    (["3"], "III"),
    (["4"], "IV"),
]
CLINICAL_STAGE_RULES: list[tuple[Sequence[str], str]] = [
    (["1", "2"], "I-II"),
    (["3", "4"], "III-IV"),
]

# Tumour site labels from raw primary-site text, first matching substring
# wins; unmatched text passes through unchanged.
SITE_RULES: list[tuple[Sequence[str], str]] = [
    (["TONGUE"], "Tongue"),
    (["CHEEK MUCOSA"], "Mouth"),
    (["INTRAHEPATIC BILE DUC"], "Liver"),
    (["ESOPHAGUS"], "Esophagus"),
    (["GASTRIC", "STOMACH", "DUODENUM"], "Stomach"),
    (["COLON", "APPENDIX", "RECTUM", "ANUS"], "Colorectal"),
    (["ANAL"], "Anal"),
    (["PANCREAS"], "Pancreas"),
    (["LUNG"], "Lung"),
    (["SKIN"], "Skin"),
    (["BREAST"], "Breast"),
]

# Treatment summaries merged for the descriptive tables; others pass through.
TX_COLLAPSE: dict[str, str] = {
    "None": "None",
    "Surgery": "None",
    "CHEM/Rad/Surgery": "CHEM/Rad",
    "CHEM/Surgery": "CHEM",
    "Rad/Surgery": "Rad",
}

# Dictionary variable names for the five recoded specimen columns.
DICTIONARY_COLUMNS: list[tuple[str, str, str]] = [
    ("race", "Race", "new_race"),
    ("ethnicity", "Ethnicity", "new_ethnicity"),
    ("primary_site", "Primary Site", "new_primary_site"),
    ("tnm_stage", "TNM Stage", "new_tnm_stage"),
    ("tx_summary", "Tx Summary", "new_tx_summary"),
]

# Seven tumour site groups reported separately.
SITE_GROUPS = ["Breast", "GI", "GU", "GYN", "Head and Neck", "Lung", "Skin"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_exact(c: str | Column, rules: list[tuple[Sequence[str], str]]) -> Column:
    """First rule whose value list holds the exact text wins; no match is NULL."""
    c = _col(c)
    out = None
    for values, label in rules:
        cond = c.isin(list(values))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def classify_substring(
    c: str | Column,
    rules: list[tuple[Sequence[str], str]],
    passthrough: bool = False,
    null_values: Sequence[str] = (),
) -> Column:
    """Ordered, case-sensitive substring rules; the first match wins.

    Values listed in ``null_values`` become NULL before any rule is tried.
    Unmatched text becomes NULL, or passes through when ``passthrough``.
    """
    c = _col(c)
    out = F.when(c.isin(list(null_values)), F.lit(None).cast("string")) if null_values else None
    for subs, label in rules:
        cond = None
        for s in subs:
            term = c.contains(s)
            cond = term if cond is None else (cond | term)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(c) if passthrough else out


def declare_levels(c: str | Column, levels: Sequence[str]) -> Column:
    """Keep only exact members of the level list; other values become NULL."""
    c = _col(c)
    return F.when(c.isin(list(levels)), c)


def collapse(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace listed values, passing every other value (and NULL) through."""
    c = _col(c)
    out = None
    for src, dst in mapping.items():
        out = F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst))
    return out.otherwise(c)


def level_metadata(levels: Sequence[str]) -> dict:
    """Column metadata recording a categorical column's level order."""
    return {"levels": list(levels)}
