"""Data collected to the driver during training must scale with model size, not dataset size."""

import time
from pathlib import Path

import numpy as np
import pytest
from kerbside.jobs.tuning import cross_validate
from kerbside.models.blocks import Blocks

HESSIAN_BYTES = 8 * 65 * 66 // 2
STATE_BYTES = 3 * 8 * (10 * 32 + 33 * 3)


def test_sum_rows_cleans_up_shuffle_files(spark):
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    local_dirs = list(block_manager.diskBlockManager().localDirsString())

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    packed = Blocks.pack(spark.range(400), ["id"], size=400, grain=1, cores=4)
    files_before = list_shuffle_files()
    assert packed.sum_rows(lambda block: block.x.sum(axis=0)).tolist() == [79_800]
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
