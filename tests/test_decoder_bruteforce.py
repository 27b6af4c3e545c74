"""The column decoder against the plain loop decoder on every stored object."""

from __future__ import annotations

import brute_pe
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from bincatalog.functions import pe
from bincatalog.operators.extract import extract_metadata
from bincatalog.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_object_decodes_like_the_plain_decoder(spark, folder):
    objects = tables.objects(spark, data_dir(folder))
    got = {tuple(r) for r in extract_metadata(objects).collect()}
    want = set()
    reasons = {}
    for r in objects.select("path", "content").collect():
        b = bytes(r["content"]) if r["content"] is not None else None
        want.add(brute_pe.metadata(r["path"], b))
        reasons[r["path"]] = brute_pe.reason(b)
    assert got == want
    spark_reasons = {
        r["path"]: r["reason"] for r in objects.select("path", pe.corrupt_reason(F.col("content")).alias("reason")).collect()
    }
    assert spark_reasons == reasons


def test_one_row_per_input_row_even_with_repeated_paths(spark):
    objects = tables.objects(spark, data_dir("odd"))
    assert extract_metadata(objects).count() == objects.count()
