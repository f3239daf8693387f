from pathlib import Path
from types import SimpleNamespace

import pytest

from tillwake.session import (
    CHECKPOINT_DIR_KEY,
    truncate_lineage,
    resolve_output_dir,
    get_checkpoint_dir,
)


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert Path(resolve_output_dir(spark, None, "job")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = truncate_lineage(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
