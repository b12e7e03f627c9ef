from gridtide.llm.cuts import apply_cuts
from gridtide.llm.frames import select_keyed_texts
from tests.llm.corpus import table


def test_merges_duplicate_nested_and_adjacent_ranges(spark):
    docs = table(spark, [(1, "0123456789abcdef")] * 200)
    ranges_expr = "inline(array((1, 6), (2, 3), (6, 8), (1, 4), (10, 12), (11, 12))) AS (start, end)"
    result_df = apply_cuts(
        docs,
        select_keyed_texts(docs).selectExpr("doc_id", "version", ranges_expr),
        b"|".join,
    )
    expected = {
        "kept": b"0|89|cdef",
        "removed": [{"start": 1, "end": 8}, {"start": 10, "end": 12}],
    }
    assert result_df.drop("row").toArrow().to_pylist() == [expected] * 200
