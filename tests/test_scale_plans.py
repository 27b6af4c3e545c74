"""Plan shapes that must hold at any size: with broadcasts disabled (as for a catalogue of
billions of rows) no shuffle carries file bytes, and listings never read them."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from bincatalog.jobs import catalog, corpus, decode, selection


def formatted_plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def shuffled_columns(df) -> list[str]:
    """Input columns of every Exchange node in the formatted plan."""
    out = []
    for block in formatted_plan(df).split("\n\n"):
        head = block.strip().split("\n", 1)[0]
        if re.match(r"\(\d+\) (Shuffle|Exchange|BroadcastExchange)", head) or " Exchange" in head:
            m = re.search(r"Input \[\d+\]: \[(.*?)\]", block)
            if m:
                out.append(m.group(1))
    return out


JOBS = [
    selection.select_new_files,
    selection.skip_processed_files,
    selection.limit_per_directory,
    catalog.catalog_extraction_diff,
    corpus.content_duplicate_groups,
    corpus.corpus_profile_by_directory,
    corpus.approx_distinct_contents_per_directory,
    corpus.top_exporting_dlls,
    corpus.size_quantiles_by_architecture,
    decode.extract_metadata,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_shuffle_moves_bytes_without_broadcasts(spark, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = job(spark, data_dir("sf0.01"))
        for cols in shuffled_columns(df):
            if "BroadcastExchange" in cols:
                continue
            assert not re.search(r"\bcontent#", cols), cols
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_listing_jobs_never_read_bytes(spark):
    for job in (selection.scan_directories, selection.skip_processed_files, corpus.largest_files_per_directory):
        plan = formatted_plan(job(spark, data_dir("sf0.01")))
        for schema in re.findall(r"ReadSchema: (struct<.*>)", plan):
            if "path:string" in schema and "modificationTime" in schema or "length:bigint" in schema:
                assert "content" not in schema, schema
