"""Document lengths in token files that the test writes, with blocks of all small sizes."""

from __future__ import annotations

import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm.token_files import document_lengths


@pytest.mark.parametrize("width, block", [(2, 1), (2, 5), (4, 7), (2, 1 << 20)])
def test_lengths_across_blocks(spark, tmp_path, width, block):
    rng = random.Random(block)
    expected = []
    for number in range(4):
        lengths = [rng.choice([0, 0, 1, 3, 12]) for _ in range(rng.randint(1, 9))]
        ids: list[int] = []
        for i, n in enumerate(lengths):
            expected.append((f"f{number}", len(ids), n))
            ids += [rng.choice([1, 2 << 8, 513]) for _ in range(n)] + [2]
        if number % 2:  # tokens that no separator follows
            expected.append((f"f{number}", len(ids), 3))
            ids += [7, 7, 7]
        (tmp_path / f"f{number}").write_bytes(struct.pack(f"<{len(ids)}{'HI'[width // 4]}", *ids))
    (tmp_path / "f9").write_bytes(b"")
    found = document_lengths(spark, str(tmp_path), 2, width, block).collect()
    assert sorted((r.file.rsplit("/", 1)[1], r.start, r.n_tokens) for r in found) == sorted(expected)


def test_one_file_is_read_by_many_tasks(spark, tmp_path):
    path = tmp_path / "with space"
    path.mkdir()
    ids = np.arange(400_000, dtype="<u4") % 1000
    (path / "tokens").write_bytes(ids.tobytes())
    found = document_lengths(spark, str(path), 999, 4, block=1_500)
    assert found.groupBy("n_tokens").count().collect() == [(999, 400)]
    assert found.agg(F.max("start")).first()[0] == 399_000


def test_a_file_that_ends_inside_an_id_is_an_error(spark, tmp_path):
    (tmp_path / "tokens").write_bytes(b"12345")
    with pytest.raises(Exception, match="multiple of element size"):
        document_lengths(spark, str(tmp_path), 2).collect()
