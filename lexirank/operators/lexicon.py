"""Stop lists and lemma dictionaries, compiled from their text and JSON files.

S (stop list) is a set of lower-cased entries; L (lemma map) maps a form to
its lemma, the last dictionary line for a form winning. Both are small next
to the corpus, and every job that uses them checks their size before
broadcasting them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.functions import lower_full, raw_words, strip_one_cr
from lexirank.session import max_broadcast_rows

DEFAULT_STOP_LISTS = ("es_base",)
# Dictionaries in the order they are applied; later ones override earlier ones.
DEFAULT_DICTIONARY_ORDER = ("es_principal", "es_correcciones")


def stop_list(stop_lines: DataFrame, lists: Sequence[str] = DEFAULT_STOP_LISTS) -> DataFrame:
    """S from stop-list lines: one trailing CR removed, lower-cased, blanks dropped, deduplicated."""
    word = lower_full(strip_one_cr("entry"))
    return (
        stop_lines.filter(F.col("list_name").isin(list(lists)))
        .select(word.alias("word"))
        .filter(F.col("word") != "")
        .distinct()
    )


def _json_entries(stop_json: DataFrame) -> DataFrame:
    """file_name, _entries (a map per array element) and reason, NULL for files that are arrays of string-to-string objects."""
    # The parser stops after the first value; inside brackets, anything that follows it is an error or a second element.
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "content", F.lit("]"))), "$", "array<variant>")
    parsed = stop_json.withColumn("_json", F.when(F.size(values) == 1, F.get(values, 0)))
    elements = F.try_variant_get("_json", "$", "array<variant>")
    maps = F.transform(elements, lambda e: F.try_variant_get(e, "$", "map<string,variant>"))
    text_only = F.forall(
        "_entries", lambda m: F.forall(F.map_values(m), lambda v: F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False)))
    )
    reason = (
        F.when(F.col("_json").isNull(), F.lit("not valid JSON"))
        .when(F.col("_entries").isNull(), F.lit("not a JSON array"))
        .when(F.exists("_entries", lambda m: m.isNull()), F.lit("array element is not an object"))
        .when(~text_only, F.lit("entry is not mapped to a string"))
    )
    return parsed.withColumn("_entries", maps).select("file_name", "_entries", reason.alias("reason"))


def stop_list_json(stop_json: DataFrame) -> DataFrame:
    """Entries of JSON stop lists (arrays of entry-to-entry objects): file_name, word.

    Keys are the entries; values are ignored. Unreadable files give no rows
    (see :func:`stop_list_json_rejects`).
    """
    keys = F.flatten(F.transform("_entries", lambda m: F.map_keys(m)))
    return (
        _json_entries(stop_json)
        .filter(F.col("reason").isNull())
        .select("file_name", F.explode(keys).alias("_key"))
        .select("file_name", lower_full("_key").alias("word"))
        .filter(F.col("word") != "")
        .distinct()
    )


def stop_list_json_rejects(stop_json: DataFrame) -> DataFrame:
    """JSON stop-list files that are not arrays of string-to-string objects, with the reason."""
    return _json_entries(stop_json).select("file_name", "reason").filter(F.col("reason").isNotNull())


def stop_list_comparison(text_list: DataFrame, json_list: DataFrame) -> DataFrame:
    """Words in exactly one of two stop lists: word, side ('text_only' or 'json_only')."""
    a = text_list.select("word").distinct().withColumn("_a", F.lit(True))
    b = json_list.select("word").distinct().withColumn("_b", F.lit(True))
    both = a.join(b, "word", "full_outer")
    side = F.when(F.col("_b").isNull(), F.lit("text_only")).when(F.col("_a").isNull(), F.lit("json_only"))
    return both.select("word", side.alias("side")).filter(F.col("side").isNotNull())


def parsed_lemma_lines(lemma_lines: DataFrame) -> DataFrame:
    """Lemma lines split into white-space fields: dict_name, line_no, line, fields, n_fields."""
    return lemma_lines.withColumn("fields", raw_words("line")).withColumn("n_fields", F.size("fields"))


def _entries(lemma_lines: DataFrame, order: Sequence[str]) -> DataFrame:
    priority = F.array_position(F.array(*[F.lit(d) for d in order]), F.col("dict_name"))
    return (
        parsed_lemma_lines(lemma_lines)
        .filter(F.col("n_fields") >= 2)
        .select(
            F.col("fields")[0].alias("form"),
            F.col("fields")[1].alias("lemma"),
            priority.alias("_priority"),
            "line_no",
        )
    )


def lemma_dictionary(
    lemma_lines: DataFrame, order: Sequence[str] = DEFAULT_DICTIONARY_ORDER
) -> DataFrame:
    """L from dictionary lines: form, lemma; the last line for a form wins."""
    return _entries(lemma_lines, order).groupBy("form").agg(
        F.max_by("lemma", F.struct("_priority", "line_no")).alias("lemma")
    )


def lemma_dictionary_rejects(lemma_lines: DataFrame) -> DataFrame:
    """Dictionary lines with exactly one field: dict_name, line_no, line (unchanged)."""
    return (
        parsed_lemma_lines(lemma_lines)
        .filter(F.col("n_fields") == 1)
        .select("dict_name", "line_no", "line")
    )


def lemma_dictionary_conflicts(
    lemma_lines: DataFrame, order: Sequence[str] = DEFAULT_DICTIONARY_ORDER
) -> DataFrame:
    """Forms given two or more distinct lemmas: form, lemmas (sorted), n_lines, winner."""
    return (
        _entries(lemma_lines, order)
        .groupBy("form")
        .agg(
            F.array_sort(F.collect_set("lemma")).alias("lemmas"),
            F.count(F.lit(1)).alias("n_lines"),
            F.max_by("lemma", F.struct("_priority", "line_no")).alias("winner"),
        )
        .filter(F.size("lemmas") >= 2)
    )


def lemma_chains(lemmas: DataFrame) -> DataFrame:
    """Entries whose lemma is itself a form with another lemma: form, lemma, next_lemma."""
    nxt = lemmas.select(F.col("form").alias("lemma"), F.col("lemma").alias("next_lemma"))
    return (
        lemmas.join(nxt, "lemma")
        .filter(F.col("next_lemma") != F.col("lemma"))
        .select("form", "lemma", "next_lemma")
    )


@dataclass(frozen=True)
class Lexicon:
    """S and L materialized once, with their sizes checked for broadcasting.

    ``stop_terms`` holds the lemmas of the stop words: no more rows than S,
    so it is always safe to broadcast once S is.
    """

    stop: DataFrame
    lemmas: DataFrame
    stop_terms: DataFrame
    stop_broadcast: bool
    lemmas_broadcast: bool

    @classmethod
    def build(cls, stop: DataFrame, lemmas: DataFrame) -> "Lexicon":
        """Cache S and L (both are small next to the corpus) and check their sizes."""
        limit = max_broadcast_rows(stop.sparkSession)
        s = stop.select("word").distinct().cache()
        l_ = lemmas.select("form", "lemma").cache()
        s_small = s.count() <= limit
        l_small = l_.count() <= limit
        ship = F.broadcast if s_small else lambda table: table  # above the limit the joins are shuffled
        sub = l_.join(ship(s.withColumnRenamed("word", "form")), "form", "left_semi")
        terms = (
            s.join(ship(sub), s.word == sub.form, "left")
            .select(F.coalesce(F.col("lemma"), F.col("word")).alias("term"))
            .distinct()
        )
        return cls(s, l_, terms, s_small, l_small)

    def stop_table(self) -> DataFrame:
        return F.broadcast(self.stop) if self.stop_broadcast else self.stop

    def lemma_table(self) -> DataFrame:
        return F.broadcast(self.lemmas) if self.lemmas_broadcast else self.lemmas

    def stop_terms_table(self) -> DataFrame:
        return F.broadcast(self.stop_terms) if self.stop_broadcast else self.stop_terms


def build_lexicon(
    stop_lines: DataFrame,
    lemma_lines: DataFrame,
    lists: Sequence[str] = DEFAULT_STOP_LISTS,
    order: Sequence[str] = DEFAULT_DICTIONARY_ORDER,
) -> Lexicon:
    """S and L compiled from their line tables and materialized for lookups."""
    return Lexicon.build(stop_list(stop_lines, lists), lemma_dictionary(lemma_lines, order))
