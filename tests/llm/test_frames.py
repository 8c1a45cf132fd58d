from pathlib import Path
from urllib.parse import urlparse

import pytest

from areastat.llm.frames import drop_materialised, materialise, with_python_columns
from tests.llm.support import documents
from tests.support.results import get_physical_plan


def test_materialises_to_checkpoint_dir_and_drops_only_materialised_data(
    spark, tmp_path
):
    materialised_df = materialise(spark.range(3), "numbers")
    output_dir = Path(urlparse(materialised_df.inputFiles()[0]).path).parent
    assert output_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    drop_materialised(materialised_df)
    assert not output_dir.exists()
    spark.range(3).write.parquet(f"{tmp_path}/given")
    with pytest.raises(KeyError):
        drop_materialised(spark.read.parquet(f"{tmp_path}/given"))


def test_python_udf_is_evaluated_once_in_bounded_batches(spark):
    def compute_batch_size(texts):
        return {"together": [sum(map(len, texts))] * len(texts)}

    input_df = documents(spark, ["x" * 100] * 50 + [None]).coalesce(1)
    result_df = with_python_columns(
        input_df, compute_batch_size, "together long", slice_bytes=1000
    ).where("together <= 1000")
    assert (
        get_physical_plan(result_df).count("ArrowEvalPython") == 1
        and result_df.count() == 51
    )
