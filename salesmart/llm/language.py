"""Identify the language of texts by combining all evidence about it.

Four kinds of evidence meet by Bayes' rule:

- the text: naive Bayes over letter trigrams, trained on texts by the language they declare. A
  text is never judged by its own trigrams, so a single wrong declaration does not prove itself;
- the declared language, as far as declarations proved right for each language;
- the address: how often each language occurs on the host, smoothed towards its suffix
  (``de``, ``com``, ...), and that towards all addresses. A text's own vote is left out.

Trigrams fall into a fixed number of slots, so a language's model has a bounded size however much
text there is; everything else is counted by grouped aggregation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import freeing, stored

_SLOTS = 1 << 14
_BLOCK = 1 << 20
#: Share of all texts' trigrams in each language's model: what no language's texts hold is then
#: equally likely in all of them, however few texts a language has.
_SHARED = 0.2
#: Taken off each count of a trigram in a language, because one that stands there once may be chance.
_CHANCE = 0.8
#: A declared language with few other texts is judged as if it had so many trigrams of all texts.
_BORROWED = 1000.0
#: Letters keep their byte, everything else becomes a space.
_LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def _slot_counts(text: str | None) -> np.ndarray:
    """How many letter trigrams of a text fall into each slot."""
    own = np.zeros(_SLOTS, np.int64)
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    for at in range(0, max(0, len(raw) - 2), _BLOCK):
        b = _LETTERS[raw[at : at + _BLOCK + 2]]
        joined = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        joined = joined[(b[1:-1] != 32)]
        own += np.bincount((joined * np.uint32(2654435761)) >> np.uint32(32 - 14), minlength=_SLOTS)
    return own


class TrigramModel:
    """What each language's texts are made of, kept only where a language has a trigram at all.

    Codes that few texts declare then cost little, however many of them there are.
    """

    def __init__(self, counts: pd.DataFrame) -> None:
        """``counts`` has ``declared``, ``slot`` and ``n``, one row per language and trigram."""
        counts = counts.sort_values("slot", kind="stable")
        places, self.languages = pd.factorize(counts["declared"], sort=True)
        slots = counts["slot"].to_numpy()
        self.lang, self.seen = places.astype(np.int32), counts["n"].to_numpy(np.float32)
        self.start = np.searchsorted(slots, np.arange(_SLOTS + 1))
        self.sizes = np.bincount(places, self.seen, len(self.languages))
        shared = np.bincount(slots, self.seen, _SLOTS) + 0.5
        self.shared = shared / shared.sum()
        self.floor = _SHARED * self.shared
        own_share = np.maximum(self.seen - _CHANCE, 0) / np.maximum(self.sizes[places], 1)
        floor = self.floor[slots]
        self.gain = np.log((1 - _SHARED) * own_share / floor + 1).astype(np.float32)

    def score(self, own: np.ndarray, declared: int | None) -> np.ndarray:
        """Log-likelihood of a text in each language, from its trigrams by slot.

        The text's own trigrams do not count for the language that it declares.
        """
        held = np.flatnonzero(own)
        times, first = own[held], self.start[held]
        widths = self.start[held + 1] - first
        upto = np.cumsum(widths)
        # Places of all languages of the first trigram, then of the second, ...
        at = np.arange(upto[-1]) + np.repeat(first - upto + widths, widths)
        langs = self.lang[at]
        scores = np.bincount(langs, self.gain[at] * np.repeat(times, widths), len(self.languages))
        if declared is not None:
            others = np.zeros(len(held))
            mine = langs == declared
            others[np.repeat(np.arange(len(held)), widths)[mine]] = self.seen[at[mine]]
            others = np.maximum(others - times - _CHANCE, 0) + _BORROWED * self.shared[held]
            others /= max(self.sizes[declared] - times.sum(), 0) + _BORROWED
            scores[declared] = times @ np.log((1 - _SHARED) * others / self.floor[held] + 1)
        return scores


def count_trigrams(rows: DataFrame) -> pd.DataFrame:
    """How often (``n``) each ``slot`` occurs in texts of each ``declared`` language."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter[int]] = {}
        for batch in freeing(batches):
            for text, lang in zip(batch["text"], batch["declared"], strict=True):
                # A language whose texts have no letters still counts as declared.
                own = counts.setdefault(lang, Counter({0: 0}))
                slots = _slot_counts(text)
                held = np.flatnonzero(slots)
                own.update(dict(zip(held.tolist(), slots[held].tolist(), strict=True)))
        for lang, own in counts.items():
            yield pd.DataFrame({"declared": lang, "slot": list(own.keys()), "n": list(own.values())})

    # At most _SLOTS rows for each declared language, and no more than its texts have trigrams.
    return (
        rows.where(F.col("declared").isNotNull())
        .select("text", "declared")
        .mapInPandas(counted, "declared string, slot long, n long")
        .groupBy("declared", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )


def _text_scores(rows: DataFrame, model: TrigramModel, most: int, swing: float) -> DataFrame:
    """Add ``text_language``, ``langs`` and ``scores``: log-likelihoods by place of the language.

    A text counts as if it had ``most`` trigrams at most: neighbouring trigrams are not independent,
    and long texts would drown all else. Languages further than ``swing`` behind the likeliest are
    left out. Texts without letters have none.
    """
    places = {name: i for i, name in enumerate(model.languages)}

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in freeing(batches):
            best, langs, scores = [], [], []
            for text, declared in zip(batch["text"], batch["declared"], strict=True):
                own = _slot_counts(text)
                n = int(own.sum())
                if not n:
                    best.append(None), langs.append(None), scores.append(None)
                    continue
                found = model.score(own, places.get(declared)) * min(1.0, most / n)
                near = np.flatnonzero(found >= found.max() - swing)
                best.append(model.languages[int(found.argmax())])
                langs.append(near.tolist())
                scores.append(found[near].tolist())
            yield batch.drop(columns="text").assign(text_language=best, langs=langs, scores=scores)

    kept = rows.drop("text").schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInPandas(
        scored, f"{fields}, text_language string, langs array<int>, scores array<double>"
    )


def _fused(
    rows: DataFrame, languages: list[str], said: Counter[tuple[int, int]], smoothing: float
) -> DataFrame:
    """Replace the evidence in ``rows`` by ``language`` and ``probability``.

    ``said[d, i]`` is how many texts in language ``i`` declare ``d``, or nothing where ``d`` is -1.
    """
    n = len(languages)
    places = {name: i for i, name in enumerate(languages)}
    overall = np.zeros(n)
    for (_, i), count in said.items():
        overall[i] += count
    base = (overall + 1) / (overall.sum() + n)
    usual = int(base.argmax())

    def level(
        langs: np.ndarray, group: list | None, total: float, own: int | None, parent: np.ndarray
    ) -> np.ndarray:
        """Shares by a group's votes without this text's own, smoothed towards ``parent``."""
        if group is None:
            return parent
        votes = {v["lang"]: v["n"] for v in group}
        if votes.get(own):
            votes[own] -= 1
            total -= 1
        counts = np.array([votes.get(i, 0) for i in langs])
        return (counts + smoothing * parent) / (total + smoothing)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, sure = [], []
            for r in batch.itertuples(index=False):
                own, declared = places.get(r.text_language), places.get(r.declared)
                if r.langs is not None:
                    langs = np.asarray(r.langs)
                else:  # without letters, only languages that something else speaks for
                    spoken = [v["lang"] for g in (r.host_votes, r.suffix_votes) if g is not None for v in g]
                    langs = np.array(sorted({usual, declared, *spoken} - {None}))
                prior = level(langs, r.suffix_votes, r.suffix_total, own, base[langs])
                joint = np.log(level(langs, r.host_votes, r.host_total, own, prior))
                if r.scores is not None:
                    joint += r.scores
                if declared is not None:
                    # How often a language's texts declare it or another one. Where few texts
                    # tell, declarations are taken to be right.
                    told = np.array([said[declared, i] for i in langs.tolist()]) + 1.0
                    joint += np.log(
                        (told + smoothing * (langs == declared)) / (overall[langs] + n + smoothing)
                    )
                top = int(joint.argmax())
                best.append(languages[langs[top]])
                sure.append(1 / np.exp(joint - joint[top]).sum())
            kept = batch[["id", "text_language", "declared"]]
            yield kept.assign(
                letters=[s is not None for s in batch["scores"]], language=best, probability=sure
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(
        judged,
        f"id {kind}, text_language string, declared string, letters boolean, language string, "
        "probability double",
    )


def identify(
    docs: DataFrame,
    id_col: str,
    text: Column,
    declared: Column,
    host: Column,
    suffix: Column,
    most_trigrams: int = 60,
    smoothing: float = 20.0,
    sure: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs``: its most probable language and how sure that is.

    Returns ``id``, ``language``, ``probability``, ``text_language`` (by the text alone),
    ``declared`` and ``accepted``: the text has letters and the probability reaches ``sure``.

    Missing evidence counts for nothing: a text without a declared language or host is judged
    by the rest. Every language that some row declares is told apart; where there are none,
    ``language`` is NULL and every text with letters is accepted. An empty table gives an empty
    result; other columns play no part.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        # The primary subtag: "fil" of "fil-PH".
        F.nullif(F.regexp_extract(F.lower(F.trim(declared)), "^[^-_]+", 0), F.lit("")).alias(
            "declared"
        ),
        host.alias("host"),
        suffix.alias("suffix"),
    )
    counts = count_trigrams(rows)
    if counts.empty:
        return rows.select(
            "id",
            F.lit(None).cast("string").alias("language"),
            F.lit(None).cast("double").alias("probability"),
            F.lit(None).cast("string").alias("text_language"),
            "declared",
            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("accepted"),
        )
    model = TrigramModel(counts)
    languages = list(model.languages)
    # The other evidence can shift two languages by no more than this against each other, so one
    # that lies further behind by its text cannot win.
    texts = docs.count() + len(languages) + smoothing
    swing = 4 * np.log(texts) + 10
    scored = stored(_text_scores(rows, model, most_trigrams, swing), "language-scores")
    voters = scored.where(F.col("text_language").isNotNull())
    places = {name: i for i, name in enumerate(languages)}
    said: Counter[tuple[int, int]] = Counter()
    for r in voters.groupBy("declared", "text_language").count().collect():
        said[places.get(r["declared"], -1), places[r["text_language"]]] += r["count"]

    # Few rows: one per language that some text is in.
    found = scored.sparkSession.createDataFrame(list(places.items()), "text_language string, lang int")

    def votes(name: str, *keys: str) -> DataFrame:
        """Languages of the texts in each group, by place in ``languages``, and their numbers."""
        each = voters.groupBy(*keys, "text_language").agg(F.count(F.lit(1)).alias("n"))
        grouped = each.join(found, "text_language").groupBy(*keys).agg(
            F.collect_list(F.struct("lang", "n")).alias(f"{name}_all"),
            F.sum("n").alias(f"{name}_total"),
        )
        return grouped.select(
            *[F.col(k).alias(f"{name}_{k}") for k in keys], f"{name}_all", f"{name}_total"
        )

    def able(votes_: str) -> Column:
        """Votes for languages that a text can have."""
        return F.filter(votes_, lambda v: F.col("langs").isNull() | F.array_contains("langs", v["lang"]))

    # Texts without a host or suffix find no votes.
    addressed = scored.join(
        votes("host", "suffix", "host"),
        (F.col("host") == F.col("host_host")) & F.col("suffix").eqNullSafe(F.col("host_suffix")),
        "left",
    ).join(votes("suffix", "suffix"), F.col("suffix") == F.col("suffix_suffix"), "left")
    evidence = addressed.select(
        "id", "text_language", "declared", "langs", "scores", "host_total", "suffix_total",
        able("host_all").alias("host_votes"), able("suffix_all").alias("suffix_votes"),
    )
    return _fused(evidence, languages, said, smoothing).select(
        "id",
        "language",
        "probability",
        "text_language",
        "declared",
        (F.col("letters") & (F.col("probability") >= sure)).alias("accepted"),
    )
