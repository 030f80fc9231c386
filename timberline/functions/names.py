"""Column-name rules for the biomass layer stack."""

from __future__ import annotations

import re

# Words that cannot be names in R; a name equal to one gets a trailing dot
# before dots become underscores.
R_RESERVED = (
    "if", "else", "repeat", "while", "function", "for", "next", "break",
    "TRUE", "FALSE", "NULL", "Inf", "NaN", "NA", "NA_integer_", "NA_real_",
    "NA_character_", "NA_complex_", "in",
)


def short_band_name(raw: str) -> str:
    """Short lower-case layer name.

    With ``NoMGT`` in the name: the text before its first occurrence, minus
    the first 10 and the last character, lower-cased
    (``TotalG7v2_Stem4to6Biomass_NoMGT_2016`` -> ``stem4to6biomass``).
    Otherwise just the lower-cased name.
    """
    if "NoMGT" in raw:
        head = raw.split("NoMGT", 1)[0]
        return head[10:-1].lower() if len(head) > 11 else ""
    return raw.lower()


def _make_name(name: str) -> str:
    valid_start = re.match(r"^([A-Za-z]|\.(?![0-9]))", name) is not None
    if not valid_start:
        name = "X" + name
    if name in R_RESERVED:
        name = name + "."
    return name


def db_safe_names(raw_names: list[str]) -> list[str]:
    """Database-safe names, in the order given.

    Lower-case, each run of characters outside ``a-z0-9`` becomes ``_``, the
    result is made a valid R-style name (``X`` prefix when it does not start
    with a letter or a dot not followed by a digit; reserved words get a
    trailing dot), duplicates get ``.1``, ``.2`` ... in order, and finally every
    dot becomes an underscore.
    """
    base = [_make_name(re.sub(r"[^a-z0-9]+", "_", n.lower())) for n in raw_names]
    seen: dict[str, int] = {}
    taken = set(base)
    out = []
    for name in base:
        if name in seen:
            k = seen[name]
            while True:
                k += 1
                cand = f"{name}.{k}"
                if cand not in taken:
                    break
            seen[name] = k
            taken.add(cand)
            out.append(cand)
        else:
            seen[name] = 0
            out.append(name)
    return [n.replace(".", "_") for n in out]
