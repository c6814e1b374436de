"""CDC topic names, which have the form `<server>.<schema>.<table>`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, split

# Default CDC topic names for the collector's database.
CDC_TOPIC_PREFIX = "dbserver1.public."
POSTS_TOPIC = "dbserver1.public.posts"
GROUPS_TOPIC = "dbserver1.public.groups"


def topic_table(topic: Column) -> Column:
    """Extract the source table name from a topic: its third dot-separated segment, or null if there is none."""
    return get(split(topic, r"\."), 2)
