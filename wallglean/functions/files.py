"""Column expressions for image file paths and content validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from wallglean.functions.values import is_true

# Suffix appended to the label in a folder name: `_2` for the downloader, none for single mode.
MAIN_SUFFIX = "_2"
SINGLE_MODE_SUFFIX = ""

JPEG_START_MARKER = b"\xff\xd8\xff"
JPEG_END_MARKER = b"\xff\xd9"

IMAGE_PATH_PATTERN = r"\A([^/]+)/img_([0-9]{1,18})\.jpg\z"


def image_path(target: Column, photo_id: Column, suffix: str = MAIN_SUFFIX) -> Column:
    """Build `<target><suffix>/img_<id>.jpg`, relative to the store root; null if the label or id is null."""
    return concat(target, lit(f"{suffix}/img_"), photo_id.cast("string"), lit(".jpg"))


def is_safe_label(target: Column) -> Column:
    """Check whether a label is a safe folder name: non-null, non-empty and free of path traversal sequences."""
    return is_true((target != "") & ~target.rlike(r"[/\\]|\.\."))


def parse_image_path(path: Column) -> dict[str, Column]:
    """Parse a file path into its `layout` ('main', 'single' or 'stray'), `target` and `id`."""
    is_valid_path = path.rlike(IMAGE_PATH_PATTERN)
    folder = substring_index(path, "/", 1)
    return {
        "layout": when(~is_valid_path, "stray")
        .when(folder.endswith(MAIN_SUFFIX), "main")
        .otherwise("single"),
        "target": when(is_valid_path, regexp_replace(folder, rf"{MAIN_SUFFIX}\z", "")),
        "id": regexp_extract(path, IMAGE_PATH_PATTERN, 2).try_cast("bigint"),
    }


def _starts_with(content: Column, marker: bytes) -> Column:
    return substring(content, 1, len(marker)) == lit(marker)


def byte_count(content: Column) -> Column:
    return length(content).cast("bigint")


def has_bytes(content: Column) -> Column:
    return is_true(length(content) > 0)


def is_sound(content: Column) -> Column:
    """Check whether `content` has the JPEG start and end markers."""
    has_end_marker = substring(
        content, -len(JPEG_END_MARKER), len(JPEG_END_MARKER)
    ) == lit(JPEG_END_MARKER)
    return is_true(_starts_with(content, JPEG_START_MARKER) & has_end_marker)


def content_verdict(content: Column) -> Column:
    """Classify content as 'empty', 'sound' (valid JPEG), 'cut_off' (truncated), 'markup' (error page) or 'other'."""
    return (
        when(~has_bytes(content), "empty")
        .when(is_sound(content), "sound")
        .when(_starts_with(content, JPEG_START_MARKER), "cut_off")
        .when(_starts_with(content, b"<"), "markup")
        .otherwise("other")
    )


def link_host(link: Column) -> Column:
    """Extract a URL's host: the text between the first `://` and the next `/` or `?`; '' if it has no scheme."""
    return regexp_extract(link, r"://([^/?]*)", 1)
