"""Canonical column names."""

from __future__ import annotations

import re
from collections.abc import Iterable

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def normalize_name(name: str) -> str:
    """Lower-case, turn each run of characters other than a-z and 0-9 into
    one underscore, and strip leading and trailing underscores."""
    return _NON_ALNUM.sub("_", name.lower()).strip("_")


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalize a list of names; raise if two normalize alike."""
    names = list(names)
    out = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both normalize to {new!r}"
            )
        seen[new] = original
    return out
