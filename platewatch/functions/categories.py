"""Categorical features derived from free text and violation codes."""

import re
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import expr

from platewatch import presets
from platewatch.functions.basic import flag, lookup
from platewatch.functions.sql import contains_any, is_in, literal

Keywords = Mapping[str, Sequence[str]]


def first_category(text: str, categories: Keywords, default: str) -> Column:
    """Return the first category with a keyword anywhere in the text, else `default`."""
    patterns = {
        name: "|".join(map(re.escape, keywords))
        for name, keywords in categories.items()
    }
    cases = " ".join(
        f"WHEN {text} RLIKE {literal(pattern)} THEN {literal(name)}"
        for name, pattern in patterns.items()
    )
    return expr(f"CASE {cases} ELSE {literal(default)} END")


def keyword_flags(text: str, keywords_by_flag: Keywords) -> dict[str, Column]:
    """Return an independent flag per keyword list, set if the text contains any of its keywords."""
    return {
        name: flag(contains_any(text, keywords))
        for name, keywords in keywords_by_flag.items()
    }


def violation_kind(code: str, codes: Keywords = presets.HIGH_RISK_CODES) -> Column:
    """Map a high-risk violation code to its category by exact match; other codes map to null."""
    return lookup(
        code, {member: kind for kind, members in codes.items() for member in members}
    )


def violation_flags(
    code: str, codes: Keywords = presets.HIGH_RISK_CODES
) -> dict[str, Column]:
    """Return flags for pest, temperature and all high-risk codes, using exact matching."""
    return {
        "has_pest_violation": flag(is_in(code, codes["pest"])),
        "has_temp_violation": flag(is_in(code, codes["temperature"])),
        "has_high_risk_violation": flag(
            is_in(code, chain.from_iterable(codes.values()))
        ),
    }
