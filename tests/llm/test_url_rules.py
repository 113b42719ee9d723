import random
import re

import pytest

from thermostream.llm.url_rules import RULES, GlobAutomaton, Rule, judge_urls


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_verdicts(spark):
    chance = random.Random(4)
    hosts = ["example.com", "www.example.com", "WWW.EXAMPLE.com", "x.net", "notexample.com", "com", "a.org", "é.com", ""]
    tails = ["", "/", "/en/", "/en", "/es/a?x=/fr/", "/fr/#/", "?/en/", "#a", "/a.example.com/en/", "/en/" + "z" * 3000]
    urls = [chance.choice(["http", "https"]) + "://" + host + tail for host in hosts for tail in tails]
    urls += [None, "", "example.com/en/", "a://b://com/", "http://user@www.example.com:80/en/", "\n://com/\n"]
    rows = [(n, url, "x", "y") for n, url in enumerate(urls + urls[:3])]
    out = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string, rest string")).collect()
    assert {row.page_id: tuple(row)[1:] for row in out} == {row[0]: plain_verdict(row[1], RULES) for row in rows}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_many_rules_use_several_words(spark):
    rules = tuple(Rule("block", f"site{n}.example", f"/part{n % 7}/") for n in range(200))
    urls = [f"https://m.site{n}.example/part{k}/x" for n in range(0, 200, 13) for k in range(7)]
    out = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {row.page_id: tuple(row)[1:] for row in out} == {n: plain_verdict(url, rules) for n, url in enumerate(urls)}


@pytest.mark.parametrize("glob", ["*a*b/*c*", "ab*", "*", "a/*/b", "**a", "*.x/y*z"])
def test_globs(glob):
    chance = random.Random(glob)
    texts = ["".join(chance.choices("ab/cxyz.", k=chance.randrange(9))) for _ in range(400)]
    head, slash, tail = glob.partition("/")
    pattern = re.escape(head).replace(r"\*", "[^/]*") + slash + re.escape(tail).replace(r"\*", ".*")
    found = GlobAutomaton([glob]).matches([text.encode() for text in texts])[:, 0]
    assert found.tolist() == [bool(re.fullmatch(pattern, text)) for text in texts]
