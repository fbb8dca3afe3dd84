"""The operators applied to the tables of a data folder; each job takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint, read_table, run_dir
from . import chat, token_counts
from .common import word_count
from .decontamination import contamination
from .filter_audit import count_interactions, judge_documents
from .katz import score_texts
from .mixing import mix_sources
from .phrases import collocations
from .quality import fit_quality, quality_score
from .secrets import KINDS, find_secrets
from .simhash import near_duplicates
from .url_filter import judge_urls
from .vector_search import nearest
from .warc import read_archives, write_archives

#: Sites and sections that the crawl takes or leaves; the longest rule that fits decides.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every crawled page by the crawl's rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3 in turn takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    sized = checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mix_sources(sized).withColumnRenamed("doc_id", "id")
    return (sized.join(mixed, F.col("doc_id").eqNullSafe(F.col("id")))
            .select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                    (F.col("size") * F.col("copies")).alias("taken")))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a context of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = token_counts.count_tokens(docs, os.path.join(folder, "piece_bpe_32k.model"))
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def chat_training_digest(events: DataFrame) -> DataFrame:
    """Format a chat event log, read the result back and report digests of it.

    One row per conversation: its turns, the digest of roles and texts, and the
    size and digest of the text that the loss covers.
    """
    rendered = chat.render(chat.fold_events(events))
    back = rendered.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                           chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of ten words from the benchmark's items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the trusted ones."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", quality_score(F.col("text"), fit_quality(docs, trusted, fold != 0)))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in KINDS]
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", *counts[:3], F.sha2(listed(known), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), counts[3])


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from every source, in every order, and the good and toxic documents lost."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    labels = (read_table(spark, data_dir, "labels").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    return count_interactions(judged.join(labels, "doc_id", "left"), ["good", "toxic"])


#: The same report for DuckDB, where ``documents`` and ``labels`` are views.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS first_id
  FROM documents),
marked AS (
  SELECT doc_id, part, {
    'A': len(words) < 200,
    'B': 100 * len(list_distinct(words)) < 50 * len(words),
    'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
    'D': regexp_matches(text, '[#$%&*|]'),
    'E': coalesce(doc_id > first_id, false)} AS f
  FROM texts),
facts AS (
  SELECT part, map(['A', 'B', 'C', 'D', 'E'], [f.A, f.B, f.C, f.D, f.E]) AS fails,
         f.A::INT + f.B::INT + f.C::INT + f.D::INT + f.E::INT AS n_fails,
         coalesce(good, false) AS good, coalesce(toxic, false) AS toxic
  FROM marked LEFT JOIN (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id) USING (doc_id)),
kinds AS (SELECT part, fails, n_fails, good, toxic, count(*) AS n FROM facts GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, unnest(range(1, 6))::INT AS step FROM orders),
outcomes AS (
  SELECT part, filter_order, step, filter_order[step] AS x, n, n_fails, good, toxic, fails[filter_order[step]] AS failed,
         len(list_filter(range(1, step), lambda i: fails[filter_order[i]])) > 0 AS gone
  FROM kinds CROSS JOIN steps),
counted AS (
  SELECT part, filter_order, step, x,
         coalesce(sum(n) FILTER (NOT gone AND NOT failed), 0)::BIGINT AS kept,
         coalesce(sum(n) FILTER (NOT gone AND failed), 0)::BIGINT AS removed,
         coalesce(sum(n) FILTER (gone AND failed), 0)::BIGINT AS redundant,
         coalesce(sum(n) FILTER (NOT gone AND failed AND good), 0)::BIGINT AS good_lost,
         coalesce(sum(n) FILTER (NOT gone AND failed AND toxic), 0)::BIGINT AS toxic_lost,
         coalesce(sum(n) FILTER (failed AND n_fails = 1), 0)::BIGINT AS unique_fails
  FROM outcomes GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, good_lost, toxic_lost, unique_fails,
       (sum(removed) OVER (PARTITION BY part, x))::BIGINT AS shapley
FROM counted
"""


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages, read the archives back and list what they hold of each page."""
    path = run_dir(spark, "page_archives") + "/warc"
    write_archives(read_table(spark, data_dir, "pages"), path)
    page_of = {name: F.regexp_extract(name, r"(-?\d+)>$", 1) for name in ("record_id", "refers_to")}
    return read_archives(spark, path).select(
        F.when(page_of["record_id"] != "", page_of["record_id"]).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of["refers_to"].cast("long").alias("refers_to"))


#: The same list for DuckDB, from the table ``pages`` itself.
PAGE_ARCHIVES_SQL = """
WITH known AS (
  SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages),
ranked AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM known)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN first_id END AS refers_to
FROM ranked
"""


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that stick together most, for every language."""
    return collocations(read_table(spark, data_dir, "documents"))


#: The same phrases for DuckDB, where ``documents`` is a view.
PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
places AS (SELECT lang, unnest(list_zip(w, w[2:], w[3:])) AS z FROM worded),
phrases AS (
  SELECT lang, 1 AS len, z[1] AS phrase FROM places
  UNION ALL SELECT lang, 2, z[1] || ' ' || z[2] FROM places
  UNION ALL SELECT lang, 3, z[1] || ' ' || z[2] || ' ' || z[3] FROM places),
counted AS MATERIALIZED (SELECT lang, len, phrase, count(*) AS a FROM phrases WHERE phrase IS NOT NULL GROUP BY ALL),
candidates AS MATERIALIZED (SELECT *, string_split(phrase, ' ') AS w FROM counted WHERE len > 1 AND a >= 10),
longer AS (
  SELECT lang, phrase, max(a) AS longer
  FROM (SELECT lang, a, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase FROM candidates WHERE len = 3)
  GROUP BY ALL),
kept AS (SELECT c.* FROM candidates c LEFT JOIN longer USING (lang, phrase) WHERE coalesce(100 * longer < 50 * a, true)),
cuts AS MATERIALIZED (
  SELECT lang, phrase, a, cut, array_to_string(w[1:cut], ' ') AS head, array_to_string(w[cut + 1:], ' ') AS tail
  FROM kept, (VALUES (1), (2)) places(cut) WHERE cut < len),
headed AS MATERIALIZED (
  SELECT cuts.*, counted.a AS l FROM cuts JOIN counted ON counted.lang = cuts.lang AND counted.phrase = head),
scored AS (
  SELECT headed.lang, headed.phrase, headed.a, cut, l, counted.a AS r,
         ((1000000::HUGEINT * headed.a * headed.a) // (l::HUGEINT * counted.a))::BIGINT AS score
  FROM headed JOIN counted ON counted.lang = headed.lang AND counted.phrase = tail),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counted WHERE len = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM lowest JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
