"""Find secrets in texts, and tell them from look-alikes with a random forest.

Patterns find candidates: every value that is assigned to a name, passwords in addresses, and long
runs of letters and digits. Most are harmless: settings, checksums, numbers, identifiers,
placeholders. A forest trained on findings that people have labelled removes those. It sees the
candidate's length, how often its characters change kind, how much of it is made of words that the
corpus uses, and what its own words, its name, its path and the words around it meant in the labelled
findings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

_QUOTED = r"(?<=[:=]\s?[\"'])[^\s\"']{8,}+(?=[\"'])"
# The password of "scheme://user:password@host".
_ADDRESS = r"(?<=[\w.\-]:)[^\s\"'<>/@:]{4,}+(?=@[\w\[])"
# An unquoted value ends before white space, quotes, closing punctuation and the next name.
_NEXT = r"[&,;][\"']?[\w.\-]++[\"']?[:=]|[.,;:)\]}]{1,3}(?:[\s\"'<>]|$)"
_BARE = (
    r"(?<=[\p{L}\p{N}_][\"'\]]?\s?[:=]\s?)(?![=:\s]|//)"
    rf"(?:(?!{_NEXT})[^\s\"'<>]){{8,}}+"
)
# A long run may end in the padding of base64; a run before "=" and a value is a name.
_RUN = r"A-Za-z+/_\-"
_FREE = (
    rf"(?<![\p{{L}}\p{{N}}+/_\-])(?=[{_RUN}]*[0-9])[{_RUN}0-9]{{16,}}+"
    rf"(?:={{1,2}}(?![{_RUN}0-9=]))?+(?!=)"
)
CANDIDATE = f"{_QUOTED}|{_ADDRESS}|{_BARE}|{_FREE}"
_AROUND = 48
#: What a candidate is assigned to, at the end of the text before it.
_NAME = r"([\p{L}\p{N}_.\-]+)[\"'\]]?\s?[:=]?\s?[\"']?$"
#: A word of the corpus, or of a labelled finding, counts from so many uses on.
_LEAST_USES = 5
_PARTS = ("name", "before", "after", "path", "value")


def _words(text: Column) -> Column:
    """Lower-cased words of a text; a capital after a small letter begins a new one."""
    parted = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\p{Ll})(\p{Lu})", "$1 $2")
    return F.filter(F.split(F.lower(parted), r"[^\p{L}]+"), lambda w: w != "")


def corpus_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``known``: every word of at least four letters that the texts use a few times."""
    words = docs.select(
        F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("known")
    ).where(F.length("known") >= 4)
    used = words.groupBy("known").agg(F.count(F.lit(1)).alias("uses"))
    return used.where(F.col("uses") >= _LEAST_USES).select("known")


def candidates(docs: DataFrame, id_col: str, text_col: str, path: Column) -> DataFrame:
    """``row``, ``id``, ``path``, ``value``, ``before`` and ``after``, one row per place in a text.

    ``row`` tells the rows of ``docs`` apart, whose ids may repeat.
    """
    pattern = F.lit(CANDIDATE)

    def ends(part: Column) -> Column:
        """What neighbours can see of a part of the text."""
        short = F.concat(F.substring(part, 1, _AROUND), F.right(part, F.lit(_AROUND)))
        return F.when(F.length(part) > 2 * _AROUND, short).otherwise(part)

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        path.alias("path"),
        F.col(text_col).alias("text"),
        F.regexp_extract_all(text_col, pattern, F.lit(0)).alias("values"),
    ).where(F.size("values") > 0)
    # The text in turns: what stands before the first value, that value, what follows it, ...
    turns = F.zip_with(
        F.split("text", CANDIDATE, -1), "values", lambda gap, value: F.array(ends(gap), ends(value))
    )
    parts = rows.select("row", "id", "path", "values", F.flatten(turns).alias("parts"))
    # Values have at least 8 characters, so this many parts always fill the neighbourhood.
    near = 2 * (_AROUND // 8) + 1

    def place(value: Column, i: Column) -> Column:
        first = F.greatest(2 * i + 2 - near, F.lit(1))
        before = F.array_join(F.slice("parts", first, 2 * i + 2 - first), "")
        after = F.array_join(F.slice("parts", 2 * i + 3, F.lit(near)), "")
        return F.struct(
            value.alias("value"),
            F.right(before, F.lit(_AROUND)).alias("before"),
            F.substring(after, 1, _AROUND).alias("after"),
        )

    places = F.explode(F.transform("values", place)).alias("place")
    return parts.select("row", "id", "path", places).select("row", "id", "path", "place.*")


def spoken_words(found: DataFrame) -> DataFrame:
    """``place``, ``part`` and ``word``: the words in and around each candidate, once per part."""
    name = F.regexp_extract("before", _NAME, 1)
    rest = F.regexp_replace("before", _NAME, "")
    texts = dict(zip(_PARTS, (name, rest, F.col("after"), F.col("path"), F.col("value")), strict=True))
    each = [
        F.struct(F.lit(part).alias("part"), F.array_distinct(_words(text)).alias("words"))
        for part, text in texts.items()
    ]
    parts = found.select("place", F.inline(F.array(*each)))
    return parts.select("place", "part", F.explode("words").alias("word"))


def word_evidence(labelled: DataFrame) -> DataFrame:
    """How many labelled findings with a word in some part are secrets, and how many are not."""
    said = spoken_words(labelled).join(labelled.select("place", "label"), "place")
    counts = said.groupBy(F.col("part").alias("in_part"), F.col("word").alias("said")).agg(
        F.sum("label").alias("true"), F.sum(1 - F.col("label")).alias("false")
    )
    return counts.where(F.col("true") + F.col("false") >= _LEAST_USES)


def features(
    found: DataFrame, dictionary: DataFrame, evidence: DataFrame, share: float
) -> tuple[DataFrame, list[str]]:
    """Add the forest's inputs to candidates; return their names as well.

    ``found`` has a ``place`` that tells its rows apart, and ``share`` is the share of secrets among
    the labelled findings.
    """
    odds = F.log((F.col("true") + 2 * share) / (F.col("false") + 2 * (1 - share)))
    odds -= F.log(F.lit(share / (1 - share)))
    judged = (
        spoken_words(found)
        .join(evidence, (F.col("part") == F.col("in_part")) & (F.col("word") == F.col("said")), "left")
        .join(dictionary, (F.col("part") == "value") & (F.col("word") == F.col("known")), "left")
        .withColumn("odds", F.coalesce(odds, F.lit(0.0)))
    )
    sums = {"f_words": F.sum(F.when(F.col("known").isNotNull(), F.length("word")))}
    for part in _PARTS:
        here = F.when(F.col("part") == part, F.col("odds"))
        sums |= {f"f_{part}_high": F.max(here), f"f_{part}_low": F.min(here)}
    spoken = judged.groupBy(F.col("place").alias("of")).agg(*[c.alias(n) for n, c in sums.items()])

    value = F.coalesce(F.col("value"), F.lit(""))
    size = F.greatest(F.length(value), F.lit(1))
    kinds = value
    for kind, letter in (("[a-z]", "a"), ("[A-Z]", "B"), ("[0-9]", "1"), ("[^aB1]", "-")):
        kinds = F.regexp_replace(kinds, kind, letter)
    inputs = {
        "f_length": size.cast("double"),
        "f_changes": F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) / size,
        "f_distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "f_digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
        "f_assigned": F.coalesce(F.col("before").rlike(r"[:=]\s?[\"']?$"), F.lit(False)).cast("double"),
        **{name: F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in sums},
        "f_words": F.coalesce(F.col("f_words"), F.lit(0)) / size,
    }
    joined = found.join(spoken, F.col("place") == F.col("of"), "left").drop("of")
    return joined.withColumns(inputs), list(inputs)


class SecretForest:
    """A forest trained on findings with ``path``, ``value``, ``before``, ``after``, ``label`` (0, 1).

    Up to ``most`` findings take part, drawn evenly from all rows, so values that repeat keep their
    weight. What words mean is learnt from one half of them and the forest from the other, because a
    finding says too much about its own words. Findings of one kind only leave nothing to learn and
    are refused.
    """

    def __init__(self, labelled: DataFrame, dictionary: DataFrame, most: int = 200_000) -> None:
        rows = labelled.where(F.col("label").isin(0, 1))
        drawn = min(1.0, most / max(1, rows.count()))
        rows = stored(
            rows.where(F.rand(5) < drawn)
            .withColumn("place", F.monotonically_increasing_id())
            .withColumn("teaches_words", F.rand(6) < 0.5),
            "secret-findings",
        )
        self.share = rows.agg(F.avg("label")).first()[0]
        if self.share in (None, 0.0, 1.0):
            raise ValueError("there must be labelled findings of both kinds to learn from")
        self.dictionary = dictionary
        self.evidence = stored(word_evidence(rows.where("teaches_words")), "secret-words")
        others = rows.where("NOT teaches_words")
        measured, names = features(others, dictionary, self.evidence, self.share)
        # Training reads its rows several times; only the measures are kept for that.
        measured = stored(measured.select(*names, "label"), "secret-measures")
        assembler = VectorAssembler(inputCols=names, outputCol="features")
        forest = RandomForestClassifier(numTrees=40, maxDepth=7, seed=5, labelCol="label")
        trained = forest.fit(assembler.transform(measured).select("features", "label"))
        self.model = PipelineModel([assembler, trained])

    def judge(self, found: DataFrame) -> DataFrame:
        """Add ``probability``, of being a secret, to candidates."""
        rows = found.withColumn("place", F.monotonically_increasing_id())
        # The numbers of the rows must stay the same while their words are looked up.
        rows = stored(rows, "secret-candidates")
        measured, _ = features(rows, self.dictionary, self.evidence, self.share)
        judged = self.model.transform(measured)
        likely = vector_to_array(F.col("probability"))[1]
        return judged.select(*found.columns, likely.alias("probability"))


def scan(
    docs: DataFrame,
    labelled: DataFrame,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """All candidates in ``docs``: ``id``, ``path``, ``value``, ``probability`` and ``secret``.

    ``secret`` is true where the forest finds it likelier than not. A value that repeats inside
    a document is judged at each place, and the likeliest place counts. NULL and empty texts have no
    candidates; missing paths and neighbours say nothing. An empty table gives an empty result; other
    columns play no part.
    """
    dictionary = stored(corpus_words(docs, text_col), "corpus-words")
    judged = SecretForest(labelled, dictionary).judge(candidates(docs, id_col, text_col, path))
    return (
        judged.groupBy("row", "id", "path", "value")
        .agg(F.max("probability").alias("probability"))
        .select("id", "path", "value", "probability", (F.col("probability") > 0.5).alias("secret"))
    )
