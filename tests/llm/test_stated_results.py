"""Counts, spans and scores against plain versions, on random texts; and the pipeline from start to end.

All credentials, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline
from supplywatch.llm import boosted_rules, byte_convnet, personal_data, secret_scan
from supplywatch.llm.texts import text_bytes
from tests.llm.rows import edited, passage


def jumbled(seed: int, pieces: list[str], count: int, longest: int = 25) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, longest))) for _ in range(count)]


def test_document_counts():
    rows = [*jumbled(1, ["a", "b", "é", "#", "<", " ", " ", "\n", "\n", "\t", "東", " "], 1500, 60), None, "", "a b c " * 500]
    counts, _ = boosted_rules.document_counts(text_bytes(pa.array(rows, pa.string())))
    for i, text in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        phrases = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if phrases[tuple(words[k : k + 3])] > 1 for j in range(3)}
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(again)]
        assert [counts[c][i] for c in boosted_rules.COUNTS] == expected, text


def test_network_scores_equal_a_plain_convolution():
    rng = np.random.default_rng(4)
    rows = ["", "x", "héllo wörld " * 3, *("".join(map(chr, rng.integers(97, 101, n))) for n in (63, 64, 65, 500, 3000))]
    net = byte_convnet.train_convnet(rows[2:], np.array([0, 1, 0, 1, 0, 1]), epochs=2)
    texts = text_bytes(pa.array(rows, pa.string()))
    scores = net.score(texts, net.tables())
    width, stride = byte_convnet.WIDTH, byte_convnet.STRIDE
    assert scores[0] == net.empty
    for text, score in zip(rows[1:], scores[1:], strict=True):
        data = text.encode()
        codes = [net.codes[byte].copy() for byte in data]
        for k in range(len(data)):
            if any(k - lag >= 3 and data[k - 3 : k + 1] == data[k - lag - 3 : k - lag + 1] for lag in byte_convnet.NEAR):
                codes[k] += net.codes[-1]
        chunks, start = [], 0
        while not chunks or start - stride + width < len(data):
            filled = [codes[k] if k < len(data) else net.codes[0] for k in range(start, start + width)]
            chunks.append(sum(code @ weights for code, weights in zip(filled, net.filters, strict=True)))
            start += stride
        hidden = np.maximum(np.max(chunks, axis=0) + net.bias, 0)
        assert abs(1 / (1 + np.exp(-(hidden @ net.weights + net.offset[0]))) - score) < 1e-4


def test_plain_identifiers_equal_their_patterns():
    def luhn(digits: str) -> bool:
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(v - 9 if v > 9 else v for v in values) % 10 == 0

    only_digits = lambda found: re.sub("[^0-9]", "", found)
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(only_digits(m)) <= 19 and luhn(only_digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(only_digits(m)) <= 15),
    }
    pieces = ["a", "Z", "@", "@", ".", ".", "-", "+", " ", "é", "(", ")", "1", "25", "256", "0", "4111 1111", "1111-1111", "+49 30", "a@b.c", "10.0.0.1", "٣"]
    found = Counter()
    for text in jumbled(2, pieces, 20_000):
        expected = {(kind, *m.span()) for kind, (p, fits) in patterns.items() for m in re.finditer(p, text) if fits(m[0])}
        assert set(personal_data.plain_identifiers(text)) == expected, text
        found.update(kind for kind, *_ in expected)
    assert min(found[kind] for kind in patterns) > 20


def test_shaped_secrets_equal_their_patterns():
    names = "|".join(re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    assign = rf"({names})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    pieces = ["Password", "passwd", "SECRET", "token", "api_key", "ApiKey", "toKen", ":", "=", " ", "'", '"', "abcdef", "012345", "AKIA", "AKIA01234567890123", "é", "\n", "="]
    found = Counter()
    for text in jumbled(3, pieces, 20_000):
        expected = {("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 12}
        expected |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18}
        assert set(secret_scan.shaped_secrets(text)) == expected, text
        found.update(kind for kind, *_ in expected)
    assert min(found["assign"], found["access"]) > 100


def test_pipeline(spark, tmp_path):
    rng = random.Random(9)
    item = passage(rng, 30)
    good = [passage(rng, 120) for _ in range(60)]
    junk = ["$$$ CLICK #### 0000 " * rng.randint(20, 40) for _ in range(60)]
    rows = good + junk
    copy, leak, mail = len(rows), len(rows) + 1, len(rows) + 2
    rows += [edited(rng, good[0], 1), f"{passage(rng, 60)} {item} {passage(rng, 60)}", f"{passage(rng, 120)} ann@example.org"]
    documents = [(i, t, "en", "web", len(t)) for i, t in enumerate(rows)]
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    mix = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(mix) == {*range(60), mail} and copy not in mix and leak not in mix
    assert mix[mail].text == rows[mail].replace("ann@example.org", "[EMAIL]")
    assert all(mix[i].text == good[i] for i in range(60))
    assert {r.copies for r in mix.values()} <= {1, 2}
