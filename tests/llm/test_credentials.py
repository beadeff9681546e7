"""Credentials found by pattern against a direct reading of the patterns, and formats learned from them. All credentials are made up."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest

from postlytics.llm.credentials import Formats, find_credentials, learn_formats, pattern_spans, with_kinds
from postlytics.llm.format_automaton import infer
from postlytics.llm.queries import credential_spans

DOCUMENTS = "doc_id long, text string"
LETTERS = string.ascii_letters + string.digits


def made_up(chance, prefix, size, letters=LETTERS):
    return prefix + "".join(chance.choice(letters) for _ in range(size))


@pytest.fixture(scope="module")
def formats(spark):
    chance = random.Random(3)
    rows = [(number, f"the usual conversation about unremarkable{chance.choice(string.ascii_lowercase)}{number}things, "
             f"token = \"{made_up(chance, 'zzk_', 24)}\" and more") for number in range(2_000)]
    return learn_formats(spark.createDataFrame(rows, DOCUMENTS), examples=500)


def spans(spark, formats, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS)
    return [[tuple(span) for span in row.spans] for row in find_credentials(rows, formats).orderBy("doc_id").collect()]


def test_patterns(spark, formats):
    key = "AKIA" + "7" * 14
    found = spans(spark, formats, [
        f"é😀 Api_Key': \"{'a' * 12}\" {key}", "password=short secret: " + "b" * 12, "PASSWD = 0123456789abcdef",
        "password=secret: abcdefghijkl", "to\u212aen=abcdefghijklm", "AKIA123 0123456789abcde"])
    assert found == [
        [("assign", 3, 26, False), ("access", 28, 46, False)], [("assign", 15, 35, False)],
        [("assign", 0, 25, False), ("hex", 9, 25, False)], [], [], []]


def test_learned_format_is_found_without_its_keyword(spark, formats):
    """Only the fixed beginning and the alphabet of earlier credentials tell that these are some."""
    chance = random.Random(4)
    tokens = [made_up(chance, "zzk_", 24) for _ in range(100)]
    usual = [f"an unremarkable{letter}{number}things or Donaudampfschifffahrt" for letter in "abcdefghij" for number in range(10)]
    assert sum(found == [("assign", 4, 32, True)] for found in spans(spark, formats, [f"see {token}, please" for token in tokens])) >= 95
    assert sum(map(bool, spans(spark, formats, usual))) == 0
    assert spans(spark, formats, [f"seeß{tokens[0]}"]) == [[]]


def test_rows_of_all_kinds(spark, formats):
    """Null, empty and very long texts, repeated and null ids, and a column named like the result."""
    long_text = "word " * 200_000 + "0123456789abcdef"
    rows = [(1, "x", 0), (1, "0123456789abcdef", 0), (1, "0123456789abcdef", 0), (None, None, 0), (2, "", 0), (3, long_text, 0)]
    found = find_credentials(spark.createDataFrame(rows, DOCUMENTS + ", spans int"), formats).collect()
    assert sorted((row.doc_id or 0, [(span.start, span.end) for span in row.spans]) for row in found) == [
        (0, []), (1, []), (1, [(0, 16)]), (1, [(0, 16)]), (2, []), (3, [(1_000_000, 1_000_016)])]


def test_only_texts_with_a_match_are_searched():
    texts = ["nothing here", None, "a password, a secret and a token", "Token: x", "AKIA7 and 0123456789abcdef", "to\u212aen=abcdefghijklm", ""]
    named = list(with_kinds(pa.array(texts)))
    assert named == list(zip([text or "" for text in texts], [[], [], [], ["assign"], ["access", "hex"], ["assign"], []]))
    assert [pattern_spans(text, kinds) for text, kinds in named] == [pattern_spans(text) for text, _ in named]


def test_unlikely_tokens_are_given_up_early_without_changing_the_kind():
    chance = random.Random(8)
    examples = {kind: [made_up(chance, prefix, 16, letters) for _ in range(200)] for kind, prefix, letters in
                [("assign", "zz_", LETTERS), ("access", "AKIA", string.ascii_uppercase), ("hex", "", "0123456789abcdef"), ("usual", "", string.ascii_lowercase)]}
    automata = {kind: infer(values) for kind, values in examples.items()}
    usual = automata.pop("usual")
    formats = Formats({kind: (automaton, -3.5) for kind, automaton in automata.items()}, usual)

    def likeliest(token, ratio):
        known = {kind: automaton.log_likelihood(token) for kind, automaton in automata.items()}
        fitting = [kind for kind in known if known[kind] >= max(usual.log_likelihood(token) + ratio, -3.5 * (len(token) + 1))]
        return max(fitting, key=known.get, default=None)

    tokens = [value for values in examples.values() for value in values]
    found = [formats.kind_of(token, ratio) for ratio in (10.0, -5.0) for token in tokens]
    assert found == [likeliest(token, ratio) for ratio in (10.0, -5.0) for token in tokens]
    assert set(found) == {"assign", "access", "hex", None}
    assert automata["access"].log_likelihood("not a key", -5.0) == float("-inf")


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    formats = learn_formats(none)
    assert formats.kinds == {} and find_credentials(none, formats).count() == 0


def test_automaton_merges_states_and_ignores_order():
    """A format that goes on for any length becomes a loop, not a state per example."""
    chance = random.Random(6)
    examples = []
    for _ in range(1_000):
        size = 1
        while chance.random() >= 0.1:
            size += 1
        examples.append(made_up(chance, "ab", size, "01"))
    automaton = infer(examples)
    assert len(automaton.states) <= 6
    assert automaton == infer(reversed(examples))
    assert automaton.log_likelihood(made_up(chance, "ab", 10, "01")) > automaton.log_likelihood("0101010101ab") + 10


def test_automaton_is_no_larger_than_the_format():
    """Twelve characters in a row need 13 states at most; the examples' prefix tree has over a thousand."""
    chance = random.Random(6)
    assert len(infer([made_up(chance, "ab", 10, "01") for _ in range(400)]).states) <= 13


def matches(text):
    """Kind, start and end of what the patterns ask for, each written out anew."""
    assigned = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(?P<value>[A-Za-z0-9+/_.=-]+)"
    for order, (kind, pattern, least) in enumerate([("assign", assigned, 12), ("access", "(?P<value>AKIA[A-Z0-9]+)", 18), ("hex", "(?P<value>[0-9a-f]+)", 16)]):
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match["value"]) >= least:
                yield match.start(), order, kind, match.end()


def test_counts_and_digests_of_all_documents(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    found = credential_spans(spark, folder).collect()
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(found) == len(texts)
    for row in found:
        base = sorted(matches(texts[row.doc_id]))
        kinds = [kind for _, _, kind, _ in base]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in base]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(filter(None, row.spans.split(",")))
