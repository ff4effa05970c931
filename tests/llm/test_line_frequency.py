"""Quality statistics against plain Python, and boilerplate on a small made-up site."""

import random
import re

from stratum.llm.line_frequency import frequent_lines, judge_documents, text_statistics


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics(spark):
    rng = random.Random(4)
    texts = [rng.choice(["", " "]) + "".join(rng.choice(["a", "b", "é#", "😀", "$x"]) + rng.choice([" ", "\n", "\t", "  ", "\x0b", "\n\n"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " ", "\n", "a", "a b", "a a a a", "a a a", "x\xa0y z w", "one two three " * 3000]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = text_statistics(rows).orderBy("doc_id").collect()
    assert [tuple(r)[2:] for r in got] == [expected(t) if len(t or "") < 9000 else (9000, 33000, 0, 0, 9000) for t in texts]


def test_boilerplate(spark):
    rng = random.Random(5)
    own = lambda n: " ".join(str(rng.random()) for _ in range(n))
    notice = "Subscribe  to our letter " + " ".join(f"w{k}" for k in range(80))
    rows = [(k, f"{notice.upper() if k % 2 else notice}\n{own(200)}", "a") for k in range(20)]
    rows += [(100 + k, f"{notice}\n{own(5)}", "a") for k in range(3)] + [(200, f"{notice}\n{own(5)}", "b"), (201, None, None), (202, "", "a"), (None, own(60), None)]
    rows += [rows[20]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = judge_documents(docs, min_documents=10, max_share=0.5)
    verdicts = sorted(((r["doc_id"], r["n_boilerplate_words"], r["kept"]) for r in got.collect()), key=str)
    own_words = [(k, 84, True) for k in range(20)] + [(100, 84, False)] * 2 + [(101, 84, False), (102, 84, False), (200, 0, True)]
    assert verdicts == sorted(own_words + [(201, 0, False), (202, 0, False), (None, 0, True)], key=str)
    texts = {r["doc_id"]: r["clean_text"] for r in got.collect()}
    assert texts[3] == rows[3][1].split("\n")[1] and texts[200] == rows[23][1]
    assert texts[201] is None and texts[202] == ""


def test_random_hosts_against_plain_python(spark):
    rng = random.Random(6)
    shared = [" ".join(f"{c}{k}" for k in range(rng.randint(1, 40))) for c in "abcdefgh"] + ["", "  "]
    rows = []
    for k in range(300):
        own = [" ".join(f"w{k}x{n}x{i}" for i in range(rng.randint(1, 40))) for n in range(2)]
        lines = own + rng.sample(shared, rng.randint(0, 8)) + rng.choices(shared, k=1)
        rng.shuffle(lines)
        rows.append((k, "\n".join(x.upper() if rng.random() < 0.3 else x for x in lines), rng.choice("xyz")))
    rows += [(1000 + k, text, host) for k, text, host in rows[:40]]
    normal = lambda line: " ".join(line.lower().split())
    wanted = {}
    for doc, text, host in rows:
        texts = {t for _, t, h in rows if h == host}
        often = lambda x: sum(x in map(normal, t.split("\n")) for t in texts) > max(30, 0.3 * len(texts))
        clean = "\n".join(x for x in text.split("\n") if not (normal(x) and often(normal(x))))
        n_words, _, _, _, repeated = expected(text)
        left = len(clean.split())
        wanted[doc] = (clean, n_words - left, n_words >= 50 and 2 * repeated <= n_words and n_words - left <= 0.7 * n_words)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = judge_documents(docs, min_documents=30, max_share=0.3).collect()
    assert {r["doc_id"]: (r["clean_text"], r["n_boilerplate_words"], r["kept"]) for r in got} == wanted
    assert len(got) == len(rows) and len({kept for *_, kept in wanted.values()}) == 2


def test_boilerplate_of_small_and_large_hosts(spark):
    own = lambda k, n: " ".join(f"w{k}x{i}" for i in range(n))
    menu = own("menu", 90)
    rows = [(k, f"{menu}\n{own(k, 10)}", "small") for k in range(20)]
    rows += [(100 + k, own("copied", 90), "mirror") for k in range(20)]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r["doc_id"] < 100, r["n_boilerplate_words"], r["kept"]) for r in got} == {(True, 90, False), (False, 0, True)}
    large = spark.createDataFrame([("h", f"{menu}\n{k}" if k < 30 else str(k)) for k in range(300)], "host string, text string")
    assert [frequent_lines(large, 5, 0.5, many).count() for many in (29, 30)] == [1, 0]


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    result = judge_documents(docs)
    assert result.count() == 0
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
