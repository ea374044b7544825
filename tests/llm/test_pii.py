"""All personal data below is made up for the tests."""

import re

from claimflow.llm.pii import PATTERNS, find_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


VALID = {"email": lambda v: True, "ip": lambda v: all(int(p) <= 255 for p in v.split(".")),
         "card": lambda v: 14 <= sum(c.isdigit() for c in v) <= 19 and luhn(v),
         "phone": lambda v: 10 <= sum(c.isdigit() for c in v) <= 15}

TEXTS = [
    "a@b.c_d@e.f x..y@z-.q.r@s.t @a.b a@b", "é𝄞 é@x.yz.com, 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.2.3.255 1.2.3.256",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 1111 1111 5500005555555559-1 41111111111111110",
    "+1 (555) 010-0199. +49 30 0000 +441234567890123456 ++4420 7946 0018-", "", None, " ",
    "12 34 56 78 90 12 3" + " 4" * 20_000, "a" * 30_000, "1" * 20_000 + "." + "2" * 20_000, "a.b@" * 2_000 + "c.d",
]


def test_base_kinds_match_the_plain_patterns(documents):
    found = {r.doc_id: r.spans for r in find_personal_data(documents(*enumerate(TEXTS))).collect()}
    for i, text in enumerate(TEXTS):
        # The plain patterns take quadratic time on long runs of letters, which have no match here.
        want = [] if i in (8, 9) else sorted(
            (m.start(), n, m.end(), kind) for n, kind in enumerate(PATTERNS)
            for m in re.finditer(PLAIN[kind], text or "") if VALID[kind](m.group()))
        assert [(s.start, s.end, s.kind) for s in found[i] if s.kind != "credential"] == [
            (a, b, kind) for a, _, b, kind in want]


def test_credentials_are_found_and_other_long_strings_left_alone(documents):
    hex_ = "0123456789abcdef0123456789abcd"
    rows = [(i, f'words and token = "{hex_}{i:02d}" more') for i in range(40)]
    rows += [(100 + i, f"see chapter-{i:02d}-of-the-long-manual today") for i in range(40)]
    found = {r.doc_id: r.spans for r in find_personal_data(documents(*rows)).collect()}
    assert all([(s.start, s.end, s.kind) for s in found[i]] == [(19, 51, "credential")] for i in range(40))
    assert not any(found[100 + i] for i in range(40))


def test_short_passwords_are_found_where_they_are_assigned(documents):
    hex_ = "0123456789abcdef0123456789abcd"
    rows = [(i, f'words and token = "{hex_}{i:02d}" more') for i in range(40)]
    rows += [(100 + i, f"see chapter-{i:02d}-of-the-long-manual today") for i in range(40)]
    texts = {200: ('password = "Tr0ub4dor&3"', "Tr0ub4dor&3"), 201: ("use pwd: hunter2hunter2.", "hunter2hunter2"),
             202: ("PASSWD='a,b;c!' x", "a,b;c!"), 203: ("the password Tr0ub4dor&3", None), 204: ("chapter: hunter2", None)}
    found = {r.doc_id: r.spans for r in find_personal_data(documents(*rows, *[(i, t) for i, (t, _) in texts.items()])).collect()}
    for i, (text, value) in texts.items():
        assert [text[s.start:s.end] for s in found[i]] == ([value] if value else [])


def test_empty_table(documents):
    assert find_personal_data(documents((1, "a")).filter("false")).count() == 0
