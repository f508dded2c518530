"""Parse and format person names from keywords (``Last, First M Jr``) and byline entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generational suffixes that may end a name.
QUALIFIERS = ("JR", "SR", "II", "III", "IV", "V")

NAME_PARTS = ("first_name", "middle", "last_name", "qualifier")

_FINAL_QUALIFIER = rf"(?:^| )({'|'.join(QUALIFIERS)})$"


def parse_person_name(
    keyword: Column, *, keep_accents: bool = False
) -> dict[str, Column]:
    """Split a person keyword into uppercased :data:`NAME_PARTS`, for use with ``withColumns``.

    The last name is everything before the first comma. Given names follow the last comma and
    keep only A-Z, which strips life dates and periods after initials; ``keep_accents`` keeps all
    Unicode letters instead. With three or more given names, only the first and last are kept.
    """
    name = F.upper(keyword)
    strip_pattern = r"[^\p{L} ]" if keep_accents else "[^A-Z ]"
    last_segment = F.trim(
        F.regexp_replace(F.substring_index(name, ",", -1), strip_pattern, "")
    )
    given_names = F.trim(F.regexp_replace(last_segment, _FINAL_QUALIFIER, ""))
    return {
        "first_name": F.nullif(F.substring_index(given_names, " ", 1), F.lit("")),
        "middle": F.when(
            given_names.contains(" "), F.substring_index(given_names, " ", -1)
        ),
        "last_name": F.substring_index(name, ",", 1),
        "qualifier": F.nullif(
            F.regexp_extract(last_segment, _FINAL_QUALIFIER, 1), F.lit("")
        ),
    }


def full_name() -> Column:
    """Concatenate the non-null :data:`NAME_PARTS` in display order."""
    return F.concat_ws(" ", *NAME_PARTS)


def author_names() -> Column:
    """Return the distinct display names in the byline, dropping empty names."""
    fields = ("firstname", "middlename", "lastname", "qualifier")
    people_sql = (
        f"arrays_zip({', '.join(f'byline.person.{field}' for field in fields)})"
    )
    parts_sql = (
        "array(upper(p.firstname), upper(p.middlename), upper(p.lastname), p.qualifier)"
    )
    names_sql = (
        f"transform({people_sql}, p -> concat_ws(' ', array_remove({parts_sql}, '')))"
    )
    return F.expr(f"array_remove(array_distinct({names_sql}), '')")
