"""The digest index goes on where it stopped, whatever the settings of the session that opens it."""

from rivulet.llm.exact_dedup import DigestIndex, deduplicate


def test_reopened_index_knows_every_text(spark, tmp_path):
    path = str(tmp_path / "index")
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    first = DigestIndex(spark, path, 4)
    assert deduplicate(docs, first).where("kept").count() == 200
    spark.sql(f"DROP TABLE {first.name}")  # as in a new session; the files stay
    again = DigestIndex(spark, path, 16)
    assert again.buckets == 4 and again.rows().count() == 200
    later = spark.range(150, 260).selectExpr("id + 1000 AS doc_id", "concat('text ', id) AS text")
    assert deduplicate(later, again).where("kept").count() == 60
