"""The language of web pages from several kinds of evidence.

The text gives a likelihood for each language, from counts of letter triples in
documents of known language. The declared markup language, the address's last
part and the host add what they usually go with: for each value the text
likelihoods of its pages are added up. A host with few pages leans on its domain,
and a domain on all pages. Bayes' rule puts the evidence together.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.texts import slices
from layerhouse.session import stored

#: Triples of bytes fall into so many bins.
BINS = 4096
#: Languages whose counts a task adds up before it passes them on.
HELD = 64
#: Neighbouring triples overlap, so their evidence counts for less, and any
#: text may hold quotes and menus in other languages.
TEXT_WEIGHT = 0.2
#: Pages that a smoothed average is worth.
SMOOTHING = 5.0
#: Columns with the pages of each language that share a value with a page.
EVIDENCE = ("of_host", "of_domain", "of_declared", "of_suffix")

#: Beginnings of what a reader of the page does not see, and the end of each.
HIDDEN = re.compile(r"<!--|<(script|style|nav|head)\b", re.I | re.A)
HIDDEN_END = {"": re.compile("-->")} | {name: re.compile(rf"</{name}\s*>", re.I | re.A) for name in ("script", "style", "nav", "head")}
TAG = re.compile(r"<[^>]*>")
#: Numbers of characters: zeros in front, and numbers beyond any character.
ZEROS = re.compile(r"&#0+(?=[0-9])")
NO_CHARACTER = re.compile(r"&#[0-9]{8,};?")


def visible_text(page: str | None) -> str:
    """The text of a page without markup, scripts, styles and menus.

    What is opened and never closed stays as text. Its end is looked for once, so
    the work follows the length of the page.
    """
    page = page or ""
    parts, shown, at, unclosed = [], 0, 0, set()
    while opening := HIDDEN.search(page, at):
        name, at = (opening[1] or "").lower(), opening.end()
        closing = None if name in unclosed else HIDDEN_END[name].search(page, at)
        if closing:
            parts.append(page[shown : opening.start()])
            shown = at = closing.end()
        else:
            unclosed.add(name)
    text = " ".join([*parts, page[shown:]])
    last = text.rfind(">") + 1
    text = TAG.sub(" ", text[:last]) + text[last:]
    return html.unescape(NO_CHARACTER.sub("\ufffd", ZEROS.sub("&#", text)))


def triples(text: str | None) -> np.ndarray:
    """Counts of hashed byte triples of the lower-case text."""
    data = np.frombuffer(" ".join((text or "").lower().split()).encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = (data[:-2] * 65599 + data[1:-1] * 257 + data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(codes, minlength=BINS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the triples of each language within a task."""
    totals: dict[str, np.ndarray] = {}

    def flushed() -> pa.RecordBatch:
        langs = [lang for lang in totals for _ in range(BINS)]
        counts = np.concatenate([*totals.values(), np.zeros(0, np.int64)])
        bins = np.tile(np.arange(BINS, dtype=np.int32), len(totals))
        totals.clear()
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(bins, pa.int32()), pa.array(counts.astype(np.int64))], ["lang", "bin", "n"])

    for batch in slices(batches):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            totals[lang] = totals.get(lang, 0) + triples(text)
        if len(totals) > HELD:
            yield flushed()
    yield flushed()


def language_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """All languages of ``docs`` (text, lang), and the log likelihood of each
    triple in each of them."""
    counts = stored(
        docs.where("lang is not null and text is not null").select("lang", "text")
        .mapInArrow(_counted, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")),
        "triples",
    )
    langs = sorted(row.lang for row in counts.select("lang").distinct().collect())
    table = np.full((len(langs), BINS), 0.5)
    seen = counts.where("n > 0").toArrow()
    table[pc.index_in(seen["lang"], pa.array(langs, pa.string())).to_numpy(), seen["bin"].to_numpy()] += seen["n"].to_numpy()
    return langs, np.log(table / table.sum(axis=1, keepdims=True))


def _likely(model: np.ndarray):
    """Replaces the html by how likely each language is from the text alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = np.array([triples(visible_text(page)) for page in batch["html"].to_pylist()]).reshape(-1, BINS)
            logs = TEXT_WEIGHT * counts @ model.T
            chances = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30))
            chances /= chances.sum(axis=1, keepdims=True)
            columns = [batch[c] for c in ("page_id", "host", "declared")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(chances), pa.list_(pa.float64()))], ["page_id", "host", "declared", "text"])

    return run


def _judged(langs: list[str], usual: np.ndarray):
    """Puts the evidence of each page together; ``usual`` is the share of each
    language in all pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(langs, pa.string())
        for batch in slices(batches):
            text, host, domain, declared, suffix = (
                batch[c].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(langs)) for c in ("text", *EVIDENCE)
            )

            def share(pages: np.ndarray, prior: np.ndarray) -> np.ndarray:
                """Without the page itself, whose text is evidence already."""
                others = np.maximum(pages - text, 0)
                return (others + SMOOTHING * prior) / (others.sum(axis=1, keepdims=True) + SMOOTHING)

            # How much more often than usual a value goes with the language.
            lift = share(declared, usual) / usual * share(suffix, usual) / usual
            weights = text * share(host, share(domain, usual)) * lift
            yield pa.RecordBatch.from_arrays(
                [
                    batch["page_id"], names.take(pa.array(weights.argmax(axis=1))), pa.array(weights.max(axis=1) / weights.sum(axis=1)),
                    names.take(pa.array(text.argmax(axis=1))), batch["declared"], batch["host"],
                ],
                ["page_id", "lang", "confidence", "text_lang", "declared", "host"],
            )

    return run


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """(page_id, lang, confidence, text_lang, declared, host) for every row of
    ``pages`` (page_id, url, html); languages are those of ``docs`` (text, lang).

    Pages without text or evidence get the language that is most common.
    Without any document of known language, lang is null.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    # A try ends where the next tag begins, so unclosed tags cost no more than others.
    declared = F.lower(F.regexp_extract("html", r"(?i)<html(?:(?!<html)[^>])*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"), "html"
    )
    langs, model = language_model(docs)
    if not langs:
        unknown = [F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("confidence", "double"), ("text_lang", "string"))]
        return rows.select("page_id", *unknown, "declared", "host")
    likely = rows.mapInArrow(_likely(model), "page_id long, host string, declared string, text array<double>")
    likely = stored(
        likely.withColumn("domain", F.regexp_extract("host", r"([^.]+\.)?[^.]+$", 0)).withColumn("suffix", F.substring_index("host", ".", -1)),
        "text_evidence",
    )

    def summed(keys: list[str], name: str) -> DataFrame:
        """How many pages of each language each value has, as far as texts tell."""
        return stored(likely.groupBy(*keys).agg(total.alias(f"of_{name}")), f"pages_by_{name}")

    total = vector_to_array(Summarizer.sum(array_to_vector("text")))
    joined = likely
    for keys, name in ((["host"], "host"), (["domain"], "domain"), (["declared"], "declared"), (["suffix"], "suffix")):
        joined = joined.join(summed(keys, name), keys)
    whole = likely.groupBy(F.lit("all")).agg(total.alias("pages")).first()
    pages_of = np.array(whole.pages) if whole else np.zeros(len(langs))
    usual = (pages_of + 1) / (max(pages_of.sum(), 1.0) + len(langs))
    return joined.select("page_id", "declared", "host", "text", *EVIDENCE).mapInArrow(
        _judged(langs, usual), "page_id long, lang string, confidence double, text_lang string, declared string, host string"
    )
