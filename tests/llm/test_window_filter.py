"""The filter of wanted window hashes misses none and lets few others pass."""

from __future__ import annotations

import numpy as np

from covera.llm.decontamination import Wanted


def test_filter_keeps_all_wanted_hashes(spark):
    rng = np.random.default_rng(5)
    wanted, others = rng.integers(-2**63, 2**63 - 1, (2, 20_000), dtype=np.int64)
    rows = spark.createDataFrame([(int(h),) for h in wanted], "hash long")
    found = Wanted.of(rows, "hash")
    assert len(found.places(wanted.view(np.uint64))) == len(wanted)
    assert len(found.places(others.view(np.uint64))) < 20
    assert not len(Wanted.of(rows.limit(0), "hash").places(wanted.view(np.uint64)))
