"""Parse free-text address lines into a normalised house number, street and unit."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common English abbreviations and their expansions.
STREET_TYPES = {
    "aly": "alley",
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "cir": "circle",
    "ct": "court",
    "dr": "drive",
    "hwy": "highway",
    "ln": "lane",
    "pkwy": "parkway",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "str": "street",
    "ter": "terrace",
    "trl": "trail",
}
DIRECTIONS = {
    "n": "north",
    "ne": "northeast",
    "e": "east",
    "se": "southeast",
    "s": "south",
    "sw": "southwest",
    "w": "west",
    "nw": "northwest",
}
UNIT_TYPES = {
    "apt": "apartment",
    "bldg": "building",
    "dock": "dock",
    "fl": "floor",
    "rm": "room",
    "ste": "suite",
    "#": "unit",
}

_UNIT_TYPE_PATTERN = "|".join(sorted({*UNIT_TYPES, *UNIT_TYPES.values()}))
UNIT_PATTERN = (
    rf"(?<![^ ])(?:{_UNIT_TYPE_PATTERN}) (?:# )?(?:[a-z]?-?\d[\w-]*+|[a-z])(?![^ ])"
)
HOUSE_NUMBER_PATTERN = r"\d++[a-z]?(?:[-/]\d++[a-z]?| \d/\d)?"
LEADING_NUMBER_PATTERN = rf"\A{HOUSE_NUMBER_PATTERN}(?![^ ])"
TRAILING_NUMBER_PATTERN = (
    rf"(?<= )(?<!highway |hwy |route |box ){HOUSE_NUMBER_PATTERN}\z"
)


def normalise_address_line(line: Column) -> Column:
    """Lowercase a line, collapse whitespace and strip punctuation other than `#`, `/` and `-`."""
    stripped = F.regexp_replace(F.lower(line), r"['’]|(?<=\b\p{L})\.(?=\p{L}\b)", "")
    spaced = F.replace(stripped, F.lit("#"), F.lit(" # "))
    return F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{M}\p{N}#/-]+", " "))


def _expand_abbreviations(text: Column, abbreviations: Mapping[str, str]) -> Column:
    lookup = F.map_from_arrays(
        F.lit(list(abbreviations)), F.lit(list(abbreviations.values()))
    )
    words = F.array_remove(F.split(text, " "), "")
    return F.nullif(
        F.array_join(
            F.transform(words, lambda word: F.coalesce(lookup[word], word)), " "
        ),
        F.lit(""),
    )


def extract_unit(normalised_line: Column) -> Column:
    """Extract the units from a normalised line, such as `suite 4` or `building b floor 2`."""
    units = F.array_join(
        F.regexp_extract_all(normalised_line, F.lit(UNIT_PATTERN), 0), ","
    )
    return _expand_abbreviations(F.regexp_replace(units, " # |,", " "), UNIT_TYPES)


def remove_unit(normalised_line: Column) -> Column:
    return F.trim(F.regexp_replace(normalised_line, f"{UNIT_PATTERN} ?", ""))


def extract_house_number(street_line: Column) -> Column:
    """Extract the leading (or else trailing) house number from a normalised line without units."""
    house_number = F.regexp_extract(
        street_line, f"{LEADING_NUMBER_PATTERN}|{TRAILING_NUMBER_PATTERN}", 0
    )
    return F.nullif(F.regexp_replace(house_number, r"\A0+(?=\d)", ""), F.lit(""))


def extract_street(street_line: Column) -> Column:
    """Strip the house number and expand abbreviations. `st` before a street name becomes `saint`."""
    street = F.when(
        street_line.rlike(LEADING_NUMBER_PATTERN),
        F.regexp_replace(street_line, LEADING_NUMBER_PATTERN, ""),
    ).otherwise(F.regexp_replace(street_line, TRAILING_NUMBER_PATTERN, ""))
    direction_pattern = "|".join([*DIRECTIONS, *DIRECTIONS.values()])
    saint_pattern = (
        rf"\A((?: (?:{direction_pattern}))? ?)st (?!(?:{direction_pattern})\z)(?=\S)"
    )
    return _expand_abbreviations(
        F.regexp_replace(street, saint_pattern, "$1saint "), STREET_TYPES | DIRECTIONS
    )
