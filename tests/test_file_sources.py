"""Round trips through plain text and JSON files."""

from __future__ import annotations

import json

from lexirank.operators import lexicon
from lexirank.sources import read_indexed_corpus, read_json_files, read_lemma_files, read_lines, read_stop_files, write_results


def test_line_numbers_are_exact_across_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(5000)]
    path = tmp_path / "corpus.txt"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, str(path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.text) for r in got) == list(enumerate(lines))


def test_indexed_corpus_numbers_files_in_order(spark, tmp_path):
    (tmp_path / "a.txt").write_text("uno\ndos\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("tres\n\ncinco\n", encoding="utf-8")
    got = read_indexed_corpus(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in got] == [(0, "uno"), (1, "dos"), (2, "tres"), (3, ""), (4, "cinco")]


def test_stop_and_lemma_files(spark, tmp_path):
    stop_dir = tmp_path / "stop"
    stop_dir.mkdir()
    (stop_dir / "es_base.txt").write_bytes("El\r\nel\r\n\"\r\n,\r\n".encode("utf-8"))
    stops = lexicon.stop_list(read_stop_files(spark, str(stop_dir)))
    assert sorted(r.word for r in stops.collect()) == sorted(["el", '"', ","])
    lemma_dir = tmp_path / "lemmas"
    lemma_dir.mkdir()
    (lemma_dir / "es_principal.txt").write_text("comen comida\n\ncomen comer extra\nsolo\n", encoding="utf-8")
    lines = read_lemma_files(spark, str(lemma_dir))
    assert {r.form: r.lemma for r in lexicon.lemma_dictionary(lines).collect()} == {"comen": "comer"}
    assert [r.line_no for r in lexicon.lemma_dictionary_rejects(lines).collect()] == [3]


def test_json_stop_files(spark, tmp_path):
    (tmp_path / "ok.json").write_text(json.dumps([{"El": "El", "el": "el", "él": "él"}]), encoding="utf-8")
    (tmp_path / "cut.json").write_text('[{"roto": "roto", ', encoding="utf-8")
    files = read_json_files(spark, str(tmp_path))
    words = sorted(r.word for r in lexicon.stop_list_json(files).collect())
    assert words == ["el", "él"]
    assert [r.file_name.rsplit("/", 1)[-1] for r in lexicon.stop_list_json_rejects(files).collect()] == ["cut.json"]


def test_write_results_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "word STRING, n BIGINT")
    for fmt in ("parquet", "json", "csv"):
        out = str(tmp_path / fmt)
        write_results(df, out, fmt)
        back = spark.read.format(fmt).option("header", "true").schema("word STRING, n BIGINT").load(out)
        assert sorted(back.collect()) == sorted(df.collect())
