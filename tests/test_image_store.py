"""Tests for listing the files in an image store. The empty files are synthetic."""

import pyarrow as pa

from wallglean.sources.image_store import FILES_PER_BATCH, _list_files


def test_large_directory_is_fully_listed_in_bounded_batches(tmp_path):
    paths = [f"photo_2/img_{photo_id}.jpg" for photo_id in range(2 * FILES_PER_BATCH)]
    paths += ["photo_2/.hidden", "photo_2/old/img_1.jpg", "stray"]
    for path in paths:
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).touch()
    batches = list(
        _list_files(
            f"file:{tmp_path}", [pa.record_batch({"path": ["photo_2", "stray"]})]
        )
    )
    assert max(batch.num_rows for batch in batches) == FILES_PER_BATCH
    listing = pa.Table.from_batches(batches)
    assert sorted(listing["path"].to_pylist()) == sorted(paths)
    assert listing["modified_at"].null_count == 0
