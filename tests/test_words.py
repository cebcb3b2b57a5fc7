import pytest

from tests.oracle import assert_same
from tidewater.functions.text import normalized_words, words_on_space
from tidewater.plans import words as W


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_word_counts_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(W.word_count(spark, d), d, W.WORD_COUNT_SQL)
    assert_same(W.word_count_normalized(spark, d), d, W.WORD_COUNT_NORMALIZED_SQL)


def test_by_source_and_rolled_files(spark, small_dir):
    assert_same(W.word_count_by_source(spark, small_dir), small_dir, W.WORD_COUNT_BY_SOURCE_SQL)
    assert_same(W.word_count_rolling_files(spark, small_dir, max_rows=50), small_dir,
                W.WORD_COUNT_NORMALIZED_SQL)


def test_tokenisers(spark):
    df = spark.createDataFrame([("a  b \nc\tD, e  \n   \n\n x \u212a",)], "text string")
    row = df.select(words_on_space(df.text).alias("w"), normalized_words(df.text).alias("n")).first()
    assert row.w == ["a", "", "b", "c\tD,", "e", "", "x", "\u212a"]
    # The Kelvin sign lower-cases to an ASCII k but is not an ASCII letter.
    assert row.n == ["a", "b", "c", "d", "e", "x"]
