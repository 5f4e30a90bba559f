import random

from pyspark.sql import functions as F

from salesmart.llm.language import identify

#: Made-up texts: common words of three languages in random order.
WORDS = {
    "en": "the of and to in that is was for with his they which from have this",
    "de": "der die und das nicht ist ein sich auf dem mit auch werden wurde für über",
    "fr": "les des est une que dans pour qui pas sur plus avec sont être aux cette",
}


def asked(spark, rows):
    docs = spark.createDataFrame(rows, "n long, body string, said string, host string, key string")
    suffix = F.substring_index("host", ".", -1)
    found = identify(docs, "n", F.col("body"), F.col("said"), F.col("host"), suffix)
    return {r["id"]: r for r in found.collect()}


def text(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def test_evidence_is_combined(spark):
    rng = random.Random(2)
    rows, truth = [], {}
    for i in range(600):
        lang = rng.choice(list(WORDS))
        said = lang if rng.random() < 0.9 else rng.choice([None, "en", "xx"])
        host = f"h{i % 7}.{lang}" if rng.random() < 0.8 else None
        rows.append((i, text(rng, lang, rng.randint(3, 60)), said, host, "x"))
        truth[i] = lang
    # A text that fits all languages is judged by its address, then by what it declares.
    rows += [(1000, "xyzzy", None, "h1.de", "x"), (1001, "xyzzy", "fr-CA", None, "x")]
    found = asked(spark, rows)
    assert sum(found[i]["language"] == lang for i, lang in truth.items()) >= 590
    assert found[1000]["language"] == "de"
    assert found[1001]["language"] == "fr"
    assert all(found[i]["accepted"] for i in truth if len(rows[i][1]) > 40)


def test_odd_rows_and_tables_without_declared_languages(spark, odd_rows):
    rows = [(i, t, None, None, "x") for i, t, _ in odd_rows] + [(None, "one", "en", None, "x")]
    found = asked(spark, rows)
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if not r["accepted"]} == {1, 2, 3}
    assert asked(spark, []) == {}
    rng = random.Random(3)
    spoken = [(100 + i, text(rng, "en", 30), "en", "a.en", "x") for i in range(30)]
    found = asked(spark, [*rows, *spoken])
    assert {i for i, r in found.items() if not r["accepted"]} == {1, 2, 3}
    assert {r["language"] for r in found.values()} == {"en"}


def test_languages_that_few_texts_declare_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, "en", 40), "en", None, "x") for i in range(100)]
    rows += [(200 + i, text(rng, "de", 40), "de", None, "x") for i in range(3)]
    # The only text of its language, one without a declaration, and a wrong declaration.
    rows += [(300, text(rng, "fr", 40), "fr", None, "x"), (301, text(rng, "de", 40), None, None, "x")]
    rows += [(302, text(rng, "en", 40), "de", None, "x")]
    found = asked(spark, rows)
    assert {found[i]["language"] for i in range(100)} == {"en"}
    assert [found[i]["language"] for i in (200, 201, 202, 300, 301, 302)] == [
        "de", "de", "de", "fr", "de", "en",
    ]
    assert all(r["accepted"] for r in found.values())


def test_three_letter_codes_stay_apart_from_two_letter_ones(spark):
    rng = random.Random(5)
    # The languages' names do not matter here: German words stand for Filipino.
    rows = [(i, text(rng, "de", 40), " fil-PH", None, "x") for i in range(30)]
    rows += [(100 + i, text(rng, "en", 40), "FI_fi", None, "x") for i in range(30)]
    found = asked(spark, rows)
    assert {(i < 100, r["declared"], r["language"]) for i, r in found.items()} == {
        (True, "fil", "fil"), (False, "fi", "fi"),
    }


def test_thousands_of_declared_codes_leave_the_common_languages_alone(spark):
    rng = random.Random(6)
    syllables = {
        "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split(),
        "de": "sch ein ich der nd ung cht ge ver ße ü ä ö ach lich keit ss tz pf ei eu au zu wei gl kn st rk".split(),
    }

    def made_up(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))

    rows = [(i, made_up("en"), "en", None, "x") for i in range(300)]
    rows += [(1000 + i, made_up("de"), "de", "a.de", "x") for i in range(100)]
    # Codes that one page each declares, as misconfigured sites do.
    rows += [(2000 + i, made_up("en"), f"code{i}", "b.com", "x") for i in range(2000)]
    found = asked(spark, rows)
    assert {found[i]["language"] for i in range(300)} == {"en"}
    assert {found[i]["language"] for i in range(1000, 1100)} == {"de"}
