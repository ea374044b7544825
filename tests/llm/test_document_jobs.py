"""The jobs over a folder's documents, compared with plain Python on texts that the test makes up."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from claimflow.llm.exact_dedup import document_copies
from claimflow.llm.line_dedup import document_lines
from claimflow.llm.pii import document_personal_data

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# None of these addresses and numbers belongs to anyone; some are damaged on purpose.
PIECES = ["ana@example.com", "a@b", "x.y@mail.example.org.", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111",
          "4111-1111-1111-1112", "+34 600 000 000", "+1 (555) 000-0000", "+12", "niño", "\U0001f600", "Cookies", "COOKIES ", "\t", "İ", ""]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(9)
    texts = [None, "", " ", "\n", "\n\n", "Ä\nä", "a\r\nb", "x" * 200_000, None]
    for i in range(150):
        lines = [" ".join(draw.choices(PIECES, k=draw.randint(0, 5))) for _ in range(draw.randint(1, 6))]
        texts.append("\n".join(lines))
    texts += draw.choices(texts, k=40)
    rows = dict(enumerate(texts))
    folder = str(tmp_path_factory.mktemp("run"))
    spark.createDataFrame([(i, t, "web") for i, t in rows.items()], "doc_id long, text string, source string").write.parquet(
        f"{folder}/documents.parquet")
    return folder, {i: t or "" for i, t in rows.items()}


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_shared_lines(spark, corpus):
    folder, texts = corpus
    key = lambda line: line.strip(SPACE).translate(LOWER)
    seen = Counter(k for t in texts.values() for k in {key(line) for line in t.split("\n")})
    want = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or seen[key(line)] < 10]
        want[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert any(dropped for _, dropped, _ in want.values())
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in document_lines(spark, folder).collect()} == want


def test_copies(spark, corpus):
    folder, texts = corpus
    same = defaultdict(list)
    for i, text in texts.items():
        same[text].append(i)
    want = {i: (max(same[t]), len(same[t]), i == max(same[t]), digest(t)) for i, t in texts.items()}
    found = document_copies(spark, folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want and len(found) == len(want)


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_of_fixed_kinds(spark, corpus):
    folder, texts = corpus
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)}
    want = {}
    for i, text in texts.items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, good)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text) if good(m[0])]
        counts = Counter(kind for _, _, kind, _ in spans)
        want[i] = (*(counts[k] for k in kinds), digest(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))))
    assert all(sum(w[k] for w in want.values()) for k in range(4))
    found = document_personal_data(spark, folder).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found} == want
