"""Quality classifier: two views of a document teach each other, then score every document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ROW, blocks, numbered, saved, utf8

# Shares of these byte classes describe a text.
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?'\"-",
    "symbol": b"!#$%&()*+/<=>@[\\]^_`{|}~", "line": b"\n", "other": bytes(range(128, 256)),
}
TEXT_FEATURES = ("words", "variety", "word_length", *_CLASSES)

# Sources and languages are hashed into these many groups each.
GROUPS = 64


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = {name: np.isin(np.arange(256), list(members)) for name, members in _CLASSES.items()}
    for block in blocks(batches, "text", 1 << 20):
        data, starts = utf8(block["text"])
        size = np.diff(starts)
        full = np.flatnonzero(size)
        out = {name: np.zeros(len(block)) for name in TEXT_FEATURES}
        for name, table in tables.items():
            if len(full):
                out[name][full] = np.add.reduceat(table[data], starts[full], dtype=np.int64) / size[full]
        for row, text in enumerate(block["text"].to_pylist()):
            words = (text or "").split()
            out["words"][row] = np.log1p(len(words))
            out["variety"][row] = np.log1p(len(set(words))) / max(out["words"][row], np.log(2))
            out["word_length"][row] = np.log1p(size[row] / max(1, len(words)))
        others = [name for name in block.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(block[name] for name in others), *out.values()], [*others, *out])


def _sums(x: np.ndarray, y: np.ndarray, weight: np.ndarray | float, w: np.ndarray) -> np.ndarray:
    """Gradient of the weighted log loss at ``w``, and behind it the rows of its Hessian."""
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    return np.append(x.T @ (weight * (p - y)), (x * (weight * p * (1 - p))[:, None]).T @ x)


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray | float = 1.0, penalty: float = 1.0,
        elsewhere: Callable[[np.ndarray], np.ndarray] | None = None, start: np.ndarray | None = None) -> np.ndarray:
    """Weights of a logistic regression with an L2 penalty, by Newton's method; the last is the bias.

    ``elsewhere`` gives the same sums as :func:`_sums` over rows that are not in ``x``.
    """
    x = _with_bias(x)
    n = x.shape[1]
    w, ridge = np.zeros(n) if start is None else start.copy(), np.full(n, penalty)
    ridge[-1] = 1e-6
    for _ in range(30):
        sums = _sums(x, y, weight, w)
        if elsewhere:
            sums += elsewhere(w)
        step = np.linalg.solve(sums[n:].reshape(n, n) + np.diag(ridge), sums[:n] + ridge * w)
        w -= step
        if np.abs(step).max() < (1e-3 if elsewhere else 1e-6):
            break
    return w


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass(frozen=True)
class CoTrained:
    """Both fitted views with their calibration (slope, shift), and the log-odds of a good text."""

    centre: np.ndarray
    scale: np.ndarray
    text: np.ndarray
    page: np.ndarray
    text_scale: np.ndarray
    page_scale: np.ndarray
    prior: float


def _text_view(rows: pd.DataFrame, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = (rows[list(TEXT_FEATURES)].to_numpy(float) - centre) / scale
    return np.column_stack([x, x * x])


def _page_view(rows: pd.DataFrame) -> np.ndarray:
    x = np.zeros((len(rows), 2 * GROUPS))
    at = np.arange(len(rows))
    x[at, rows["source_group"]] = 1
    x[at, GROUPS + rows["lang_group"]] = 1
    return x


def _text_odds(w: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> Column:
    """Log-odds of a good text by its own features."""
    odds = F.lit(float(w[-1]))
    for n, name in enumerate(TEXT_FEATURES):
        x = (F.col(name) - float(centre[n])) / float(scale[n])
        odds += x * float(w[n]) + x * x * float(w[n + len(TEXT_FEATURES)])
    return odds


def _page_odds(w: np.ndarray) -> Column:
    """Log-odds of a good text by its page."""
    weights = F.array(*(F.lit(float(v)) for v in w[:-1]))
    return F.get(weights, F.col("source_group")) + F.get(weights, F.col("lang_group") + GROUPS) + float(w[-1])


def _taught_pages(pool: DataFrame, odds: Column, sure: float) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """What the text view is sure of, as counts of good and bad rows per kind of page, of which there are few."""
    kinds = pool.groupBy("source_group", "lang_group").agg(
        F.count_if(odds >= sure).alias("good"), F.count_if(odds <= -sure).alias("bad")).toPandas()
    return (pd.concat([kinds, kinds]), np.repeat([1.0, 0.0], len(kinds)),
            np.append(kinds["good"], kinds["bad"]).astype(float))


def _taught_texts(pool: DataFrame, odds: Column, sure: float, centre: np.ndarray, scale: np.ndarray,
                  rows: int) -> Callable[[np.ndarray], np.ndarray] | None:
    """Sums for :func:`fit` over all rows that the page view is sure of, which weigh as much as ``rows`` rows at most."""
    known = pool.select(*TEXT_FEATURES, odds.alias("odds")).where(F.abs("odds") >= sure)
    found = known.count()
    if not found:
        return None

    def at(w: np.ndarray) -> np.ndarray:
        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(w) * (len(w) + 1))
            for batch in batches:
                part = batch.to_pandas()
                total += _sums(_with_bias(_text_view(part, centre, scale)), (part["odds"] > 0).to_numpy(float), 1.0, w)
            yield pa.RecordBatch.from_pydict({"n": pa.array(range(len(total)), pa.int32()), "value": total})

        sums = known.mapInArrow(add, "n int, value double").groupBy("n").agg(F.sum("value").alias("value"))
        return sums.toPandas().sort_values("n")["value"].to_numpy() * min(1.0, rows / found)
    return at


def co_train(labelled: pd.DataFrame, pool: DataFrame, rounds: int = 4, confident: float = 0.95) -> CoTrained | None:
    """Fit both views; None if ``labelled`` (with column ``good``) lacks one of the classes.

    In each round, each view labels the rows of ``pool`` that it is sure of, and the other view
    trains on all of them too. However many there are, they weigh no more than the labelled
    rows together. A fifth of the labelled rows is held out to calibrate.
    """
    if labelled["good"].nunique() < 2:
        return None
    values = labelled[list(TEXT_FEATURES)].to_numpy(float)
    centre, scale = values.mean(0), values.std(0) + 1e-3
    held = np.arange(len(labelled)) % 5 == 4
    if labelled["good"][held].nunique() < 2 or labelled["good"][~held].nunique() < 2:
        held = np.zeros(len(labelled), bool)
    train, test = labelled[~held], labelled[held] if held.any() else labelled
    y, sure = train["good"].to_numpy(float), float(np.log(confident / (1 - confident)))
    texts, pages = _text_view(train, centre, scale), _page_view(train)
    text, page = fit(texts, y), fit(pages, y)
    for _ in range(rounds - 1):
        kinds, labels, counts = _taught_pages(pool, _text_odds(text, centre, scale), sure)
        taught = _taught_texts(pool, _page_odds(page), sure, centre, scale, len(train))
        counts *= min(1.0, len(train) / max(1.0, counts.sum()))
        text = fit(texts, y, elsewhere=taught, start=text)
        page = fit(np.vstack([pages, _page_view(kinds)]), np.append(y, labels), np.append(np.ones(len(y)), counts))
    good = test["good"].to_numpy(float)
    scales = [fit(_logit(x, w)[:, None], good) for x, w in ((_text_view(test, centre, scale), text), (_page_view(test), page))]
    share = float(np.clip(good.mean(), 1e-3, 1 - 1e-3))
    return CoTrained(centre, scale, text, page, *scales, float(np.log(share / (1 - share))))


def _score(model: CoTrained) -> Column:
    """Log-odds of a good text: both calibrated views, less the prior that each contains."""
    return (_text_odds(model.text, model.centre, model.scale) * float(model.text_scale[0]) + float(model.text_scale[1])
            + _page_odds(model.page) * float(model.page_scale[0]) + float(model.page_scale[1]) - model.prior)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000,
                  keep_from: float = 0.1) -> DataFrame:
    """Probability that each document of ``docs`` (``doc_id, text, source, lang``) is good.

    ``labels`` (``doc_id, quality``: 1 good, 0 bad) covers some documents. One view of a
    document is its text (length, variety and length of words, shares of kinds of
    characters), the other its page's source and language. They are fitted by co-training on
    at most ``sample`` labelled rows, those with the smallest hashes of their ids, and on all
    unlabelled ones, and score every row.

    Returns ``doc_id, quality`` (probability) and ``kept``, true from ``keep_from`` on; one row
    per row of ``docs``. Null texts count as empty, null sources and languages as groups of
    their own. Without labels of both classes every document gets null and is kept. A column
    ``ROW`` of ``docs`` is returned too.
    """
    def group(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(GROUPS)).cast("int").alias(f"{name}_group")

    fields = ", ".join(f"{name} double" for name in TEXT_FEATURES)
    row = [ROW] if ROW in docs.columns else []
    measured = saved(docs.select("doc_id", "source", "lang", *row, "text")
                     .mapInArrow(_measure, ", ".join(["doc_id long, source string, lang string",
                                                      *(f"{name} long" for name in row), fields]))
                     .select("doc_id", *row, group("source"), group("lang"), *TEXT_FEATURES))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    rows = measured.join(known, "doc_id", "left")
    pick = [F.xxhash64("doc_id"), F.col("doc_id")]
    labelled = rows.where("good is not null").orderBy(*pick).limit(sample).toPandas()
    model = co_train(labelled, saved(rows.where("good is null").select("source_group", "lang_group", *TEXT_FEATURES)))
    quality = F.lit(None).cast("double") if model is None else 1 / (1 + F.exp(-_score(model)))
    return (measured.select("doc_id", *row, quality.alias("quality"))
            .withColumn("kept", F.coalesce(F.col("quality") >= keep_from, F.lit(True))))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, without ``ROW``; ids may be null or repeated."""
    rows = numbered(docs)
    return rows.join(score_quality(rows, labels).where("not kept").select(ROW), ROW, "left_anti").drop(ROW)
