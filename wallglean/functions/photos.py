"""Column expressions for selecting photo renditions and for serializing and parsing posts' photo lists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    forall,
    greatest,
    lit,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from wallglean.functions.files import MAIN_SUFFIX, image_path
from wallglean.functions.json_text import parse_json
from wallglean.functions.values import empty_if_null, let, alias_columns
from wallglean.schemas import INT, STORED_PHOTO_SCHEMA, STRING, struct_of

# Target length of an image's longer edge, in pixels.
PREFERRED_EDGE_LENGTH = 604

# Match Python's hex escapes for unprintable characters, and `None` literals outside quoted strings.
_PYTHON_BYTE_ESCAPE = r"\G((?:[^\\]|\\[^x])*+)\\x"
_PYTHON_NONE = r"""\G((?:[^'"N]|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")*+)None"""

SizePolicy = Callable[[Column], Column]


def _renditions(sizes: Column) -> Column:
    def build_rendition(size: Column, index: Column) -> Column:
        edge = greatest(size["height"], size["width"])
        distance = F.abs(edge.cast("bigint") - PREFERRED_EDGE_LENGTH)
        return struct(
            *alias_columns(distance=distance, place=index, edge=edge, link=size["url"])
        )

    return transform(sizes, build_rendition)


def nearest_size(sizes: Column) -> Column:
    """Return the `edge` and `link` of the rendition closest to the preferred edge length, taking the first on ties.

    Returns null if every rendition has zero size or is at least twice the preferred length.
    """
    return array_min(
        F.filter(
            _renditions(sizes), lambda size: size["distance"] < PREFERRED_EDGE_LENGTH
        )
    )


def sequential_size(sizes: Column) -> Column:
    """Select a rendition with the legacy order-dependent policy; use it to match the files in older collections.

    A rendition replaces the current selection when its distance from the preferred edge length is less than that
    selection's *edge*, so edges 75, 130, 604, 807, 1280 give 1280.
    """

    def update_selection(selected: Column, size: Column) -> Column:
        should_replace = size["distance"] < coalesce(
            selected["edge"], lit(PREFERRED_EDGE_LENGTH)
        )
        return when(
            should_replace, struct(*alias_columns(edge=size["edge"], link=size["link"]))
        ).otherwise(selected)

    return aggregate(
        _renditions(sizes),
        lit(None).cast(struct_of(edge=INT, link=STRING)),
        update_selection,
    )


SIZE_POLICIES: dict[str, SizePolicy] = {
    "nearest": nearest_size,
    "sequential": sequential_size,
}


def kept_photos(attachments: Column, size_policy: SizePolicy = nearest_size) -> Column:
    """Extract the photo attachments that have an id and a link, in order, as (att_index, id, date, link)."""

    def build_photo(attachment: Column, index: Column) -> Column:
        photo = attachment["photo"]
        link = when(attachment["type"] == "photo", size_policy(photo["sizes"])["link"])
        return struct(
            *alias_columns(
                att_index=index, id=photo["id"], date=photo["date"], link=link
            )
        )

    return F.filter(
        transform(attachments, build_photo),
        lambda photo: photo["id"].isNotNull() & (photo["link"] != ""),
    )


def with_paths(photos: Column, target: Column, suffix: str = MAIN_SUFFIX) -> Column:
    """Add a path to each photo, returning the structs stored with a post: (id, date, link, path)."""
    return transform(
        photos,
        lambda photo: struct(
            *(photo[name].alias(name) for name in ("id", "date", "link")),
            image_path(target, photo["id"], suffix).alias("path"),
        ),
    )


def photo_list_text(photos: Column) -> Column:
    """Serialize a photo list as strict JSON, including null fields; '' for a null list."""
    return empty_if_null(to_json(photos, {"ignoreNullFields": "false"}))


def _normalize_python_literals(text: Column) -> Column:
    normalized = regexp_replace(
        regexp_replace(text, _PYTHON_BYTE_ESCAPE, r"$1\\u00"), _PYTHON_NONE, "$1null"
    )
    return when(
        text.contains("{'") & (text.contains(r"\x") | text.contains("None")), normalized
    ).otherwise(text)


def parse_photo_list(text: Column) -> Column:
    """Parse a list of objects from JSON or a Python repr; null for truncated or otherwise invalid input."""
    photos = when(
        text != "",
        parse_json(
            _normalize_python_literals(text),
            ArrayType(STORED_PHOTO_SCHEMA),
            single_quotes=True,
        ),
    )
    return let(
        photos,
        lambda parsed: when(forall(parsed, lambda photo: photo.isNotNull()), parsed),
    )


def is_photo_list_missing(text: Column) -> Column:
    """Check whether a post's photo list is missing (null or ''), as opposed to an empty or malformed list."""
    return empty_if_null(text) == ""


def is_real_photo(photo: Column) -> Column:
    """Check whether a list element refers to a photo; legacy lists contain placeholders with a zero or missing id."""
    return photo["id"] != 0


def filter_valid_photos(photos: Column) -> Column:
    return F.filter(photos, is_real_photo)
