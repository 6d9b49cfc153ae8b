"""Header normalisation: unique snake_case column names."""

from __future__ import annotations

import re
from collections.abc import Sequence


def snake_case(name: str) -> str:
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", str(name).strip())
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    if not s:
        s = "x"
    if s[0].isdigit():
        s = "x" + s
    return s


def clean_names(names: Sequence[str]) -> list[str]:
    """Snake-case names, later repeats suffixed _2, _3, ... ('Study ID', 'study.id' -> study_id, study_id_2)."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for n in names:
        base = snake_case(n)
        if base in seen:
            seen[base] += 1
            cand = f"{base}_{seen[base]}"
            while cand in seen:
                seen[base] += 1
                cand = f"{base}_{seen[base]}"
            seen[cand] = 1
            out.append(cand)
        else:
            seen[base] = 1
            out.append(base)
    return out
