import hashlib
import random

from pyspark.sql import functions as F

from salesmart.llm import secrets

FINDINGS = "path string, value string, before string, after string, label int"


def invented(n, seed):
    """Credentials and look-alikes invented for this test."""
    rng = random.Random(seed)
    for i in range(n):
        value = hashlib.sha1(f"{seed}{i}".encode()).hexdigest()
        name, value, label = rng.choice(
            [("token", value, 1), ("api_key", value[:32], 1), ("sha1", value, 0),
             ("order", str(rng.randrange(10**16, 10**17)), 0), ("token", "example_token_0000", 0)]
        )
        yield "src", value, f'some words {name} = "', '" more words', label


#: Ways to write a value down, with what stands before and after it.
FORMS = [(' = "', '"'), (": ", ""), ("=", ""), ("='", "'"), (": ", ",")]


def in_every_form(n, seed):
    """Findings invented for this test: random values, pass phrases, and look-alikes of both."""
    rng = random.Random(seed)
    words = "correct horse battery staple letme monkey dragon summer winter river table garden".split()
    for i in range(n):
        digest = hashlib.sha1(f"{seed}{i}".encode()).hexdigest()
        phrase = rng.choice("-_.").join(rng.choices(words, k=3))
        before, after = rng.choice(FORMS)
        kinds = [
            (rng.choice(["token", "auth_token", "API_KEY", "client_secret"]), digest, 1),
            (rng.choice(["password", "db_password", "passwd_of_the_replica"]), phrase, 1),
            ("password", f"{rng.choice(words)}me{rng.randrange(100)}", 1),
            ("aws_access_key_id", "AKIA" + digest[:16].upper(), 1),
            (rng.choice(["sha1", "checksum", "commit"]), digest, 0),
            (rng.choice(["title", "file", "branch"]), phrase, 0),
            ("order", str(rng.randrange(10**16, 10**17)), 0),
            (rng.choice(["token", "password"]), rng.choice(["your_token_here_12345", "xxxxxxxxxxxx"]), 0),
        ]
        if i % 9 == 0:
            yield "src", f"{phrase}", f"postgres://{rng.choice(words)}:", "@db.host/x", 1
        elif i % 9 == 1:
            yield "src", digest, "Authorization: Bearer ", "", 1
        else:
            name, value, label = rng.choice(kinds)
            yield "src", value, f"some words {name}{before}", f"{after} more words", label


def known(spark):
    return spark.createDataFrame([("some",), ("correct",), ("river",)], "known string")


def test_held_out_secrets_of_every_form_are_found(spark):
    forest = secrets.SecretForest(spark.createDataFrame(list(in_every_form(2000, 1)), FINDINGS), known(spark))
    # Judging leaves labels aside; the truth travels in the path, which says nothing by itself.
    tested = spark.createDataFrame(list(in_every_form(800, 2)), FINDINGS)
    truth = tested.select(F.col("label").cast("string").alias("path"), "value", "before", "after")
    judged = forest.judge(truth).collect()
    for label in ("0", "1"):
        right = [(r["probability"] > 0.5) == (label == "1") for r in judged if r["path"] == label]
        assert sum(right) >= 0.9 * len(right)


def test_a_repeated_placeholder_is_learnt_from_many_findings(spark):
    # Invented findings: random-looking tokens, and one placeholder that stands in a fifth of them.
    fifth = F.col("id") % 5 == 0
    findings = spark.range(100_000).select(
        F.lit("src").alias("path"),
        F.when(fifth, "your_token_here_12345").otherwise(F.sha1(F.col("id").cast("string"))).alias("value"),
        F.lit('some words token = "').alias("before"),
        F.lit('" more words').alias("after"),
        F.when(fifth, 0).otherwise(1).alias("label"),
    )
    judged = secrets.SecretForest(findings, known(spark), most=20_000).judge(findings.limit(50))
    assert judged.where("(probability > 0.5) = (value = 'your_token_here_12345')").count() == 0


def test_secrets_are_found_and_look_alikes_are_not(spark, documents, odd_rows):
    value = hashlib.sha1(b"invented").hexdigest()
    rows = [
        *odd_rows,
        (50, f'set the token = "{value}" and go, token = "{value}"'),
        (51, f'the file has sha1 = "{value}" as always'),
        (52, "order 12345678901234567 is on its way"),
    ]
    findings = spark.createDataFrame(list(invented(600, 1)), FINDINGS)
    found = secrets.scan(documents(rows), findings, F.col("source")).collect()
    assert {(r["id"], r["value"]) for r in found} == {
        (50, value), (51, value), (52, "12345678901234567"),
    }
    assert {r["id"] for r in found if r["secret"]} == {50}
    assert len(found) == 3
    assert secrets.scan(documents([]), findings, F.col("source")).count() == 0


def test_unquoted_values_are_candidates(documents):
    # Invented credentials and look-alikes.
    cases = {
        "password: letmein99": ["letmein99"],
        "db_password: correct-horse-battery, as ever": ["correct-horse-battery"],
        "API_KEY=abcdEFGHijklMNOPqrst": ["abcdEFGHijklMNOPqrst"],
        "export GITHUB_TOKEN=ghp_16C7e42F292c6912E7": ["ghp_16C7e42F292c6912E7"],
        "export MY_SERVICE_2_ACCESS=ghp_16C7e42F292c6912E7.": ["ghp_16C7e42F292c6912E7"],
        "https://a.example/?token=abcdefgh&page=1": ["abcdefgh"],
        "{a:b,secret:abcdefgh}": ["abcdefgh"],
        "see YWJjZGVmZ2hpamtsbW5vcA== there": ["YWJjZGVmZ2hpamtsbW5vcA=="],
        "author: Hemingway, note: something": ["Hemingway", "something"],
        "password_of_the_production_replica_db: letmeinagain": ["letmeinagain"],
        "postgres://admin:hunter2x@db.host/x": ["hunter2x"],
        "Authorization: Bearer abcdef0123456789": ["abcdef0123456789"],
        "it was late: nothing else": [],
        "token=" + "ab1" * 100_000: ["ab1" * 100_000],
    }
    docs = documents(list(enumerate(cases)))
    found = secrets.candidates(docs, "doc_id", "text", F.col("source")).collect()
    for i, (text, values) in enumerate(cases.items()):
        assert [r["value"] for r in found if r["id"] == i] == values, text[:50]


def test_a_value_is_judged_at_each_place(spark, documents):
    value = hashlib.sha1(b"invented too").hexdigest()
    rows = [(1, f'the sha1 = "{value}" of it, {"and so on " * 20} some words token = "{value}" more words')]
    found = secrets.candidates(documents(rows), "doc_id", "text", F.col("source")).collect()
    text = rows[0][1]
    first, second = text.index(value), text.rindex(value)
    assert [(r["before"], r["after"]) for r in found] == [
        (text[max(0, at - 48) : at], text[at + 40 : at + 88]) for at in (first, second)
    ]
    # Many values close together see each other.
    close = " ".join(f"{i:016d}" for i in range(40))
    found = secrets.candidates(documents([(2, close)]), "doc_id", "text", F.col("source")).collect()
    assert [(r["before"], r["after"]) for r in found] == [
        (close[max(0, at - 48) : at], close[at + 16 : at + 64]) for at in range(0, len(close), 17)
    ]
    findings = spark.createDataFrame(list(invented(600, 1)), FINDINGS)
    (judged,) = secrets.scan(documents(rows), findings, F.col("source")).collect()
    assert (judged["value"], judged["secret"]) == (value, True)
