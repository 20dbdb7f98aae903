"""Personal data in texts, learned from labelers that are each right only some of the time.

Strict patterns find email addresses, IP addresses, card and phone numbers; these finds always count. Looser
ones propose more: addresses written out to mislead crawlers, phone numbers without a country code, bank accounts and names of
people. No one has labelled these proposals, so

1. labelers vote on each: its form, checksums, lists of known names and prefixes, and the words around it.
   Each says yes, no or nothing.
2. Expectation-maximisation over all votes of the corpus estimates how reliable each labeler is, from how
   they agree, and so how likely each proposal is personal data.
3. A classifier learns these likelihoods from the words around a span and its shape, so that it can judge
   spans on which no labeler has a say. It decides on the loose proposals.

Only counts of equal votes and a bounded sample of spans leave the tasks.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.grouped import best_of_each
from reelstat.session import checkpointed

EMAIL, IP, CARD, PHONE, ACCOUNT, NAME = KINDS = ("email", "ip", "card", "phone", "account", "name")
PLAIN_KINDS = KINDS[:4]
SAMPLE_SPANS = 4000  # spans of each kind, strict and loose, that the classifier is trained on
LIKELY = 0.5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Loose proposals.
_SPELLED_AT = re.compile(r" ?[\[(]at[\])] ?| at (?=[\w-]{1,63} dot )")
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.| dot | ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63})+")
_LOCAL_PHONE = re.compile(r"(?<![\w.+(/-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,5}(?:[ .-]?\d{2,4}){1,3}(?![\w/]|[.-]\d)")
_ACCOUNT = re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NAME = re.compile(r"\b[A-ZÀ-Þ][a-zß-ÿ]{1,20}(?:[ -][A-ZÀ-Þ][a-zß-ÿ]{1,20}){1,2}\b")

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    "alice andrew anna anne anthony antonio barbara bernard brian carlos carmen catherine charles charlotte christian christine "
    "claire claudia daniel david diego dieter elena elizabeth emily emma eric felix fernando francisco frank gabriel george "
    "hans heinrich helen isabel jack jacques james jane javier jean jennifer jessica joan john jorge jose joseph juan julia "
    "julie karen karl katharina kevin klaus laura lucas lucia luis manuel marc margaret maria marie mark martin mary matthew "
    "michael michel miguel monika nancy nicolas nina olivier pablo patricia paul pedro peter philippe pierre rachel richard "
    "robert rosa sandra sarah sophie stefan stephen susan thomas ursula victor william wolfgang".split()
)
# Words that announce each kind of data, in the same languages.
CUES = {
    EMAIL: frozenset("email mail contact write reach courriel adresse kontakt correo".split()),
    IP: frozenset("ip host server address client".split()),
    CARD: frozenset("card visa mastercard credit carte karte kreditkarte tarjeta".split()),
    PHONE: frozenset("phone tel telephone call mobile cell fax whatsapp téléphone appelez portable telefon anruf handy teléfono llame móvil".split()),
    ACCOUNT: frozenset("iban account bank transfer compte konto cuenta".split()),
    NAME: frozenset("mr mrs ms dr name dear sincerely regards contact monsieur madame nom herr frau liebe grüße señor señora nombre".split()),
}
# Words that announce numbers and names of other things.
OTHER_CUES = frozenset(
    "isbn issn doi order invoice version ref reference serial sku page pages figure table section chapter lines date since between "
    "years population usd eur price total commande seite bestellung página pedido street avenue rue university museum".split()
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    strict: bool = True


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Finds each ``@`` with a domain first, so that long runs of letters are read only once."""
    done = 0
    for m in _DOMAIN.finditer(text):
        lead = text[max(done, text.rfind("@", done, m.start()) + 1) : m.start()]
        size = len(lead) - len(lead.rstrip(_LOCAL))
        if size:
            yield Span(EMAIL, m.start() - size, m.end())
            done = m.end()


def plain_spans(text: str) -> list[Span]:
    """What the strict patterns find, by kind and start."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [Span(IP, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span(CARD, *m.span()))
        if "+" in text:
            found += [Span(PHONE, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def proposals(text: str, plain: list[Span]) -> list[Span]:
    """Loose finds that overlap neither each other nor the plain ones."""
    found = []
    for m in _SPELLED_AT.finditer(text) if "at" in text else ():
        lead = text[max(0, m.start() - 64) : m.start()]
        size = len(lead) - len(lead.rstrip(_LOCAL))
        domain = _SPELLED_DOMAIN.match(text, m.end())
        if size and domain:
            found.append(Span(EMAIL, m.start() - size, domain.end(), False))
    if _DIGIT.search(text):
        found += [Span(PHONE, *m.span(), False) for m in _LOCAL_PHONE.finditer(text) if 7 <= len(_DIGIT.findall(m[0])) <= 15]
        found += [Span(ACCOUNT, *m.span(), False) for m in _ACCOUNT.finditer(text)]
    found += [Span(NAME, *m.span(), False) for m in _NAME.finditer(text)]
    kept, end = [], 0
    blocked = sorted((s.start, s.end) for s in plain)
    at = 0
    for span in sorted(found, key=lambda s: (s.start, -s.end)):
        while at < len(blocked) and blocked[at][1] <= span.start:
            at += 1
        if span.start >= end and (at == len(blocked) or blocked[at][0] >= span.end):
            kept.append(span)
            end = span.end
    return kept


def _group(span: Span) -> str:
    return span.kind if span.strict else f"loose {span.kind}"


def _words_around(text: str, span: Span) -> tuple[list[str], list[str]]:
    return re.findall(r"\w+", text[max(0, span.start - 40) : span.start].lower())[-4:], re.findall(r"\w+", text[span.end : span.end + 30].lower())[:2]


# Labelers: each takes the span's kind, its text and the words before it, and says yes (1), no (0) or nothing (None).


def _by_form(kind: str, said: str, before: list[str]) -> int | None:
    """Dates, years and amounts look like phone numbers; a known mail ending makes an address."""
    if kind == PHONE:
        if re.fullmatch(r"(?:19|20)\d\d[ ./-].*|\d{1,2}[./-]\d{1,2}[./-](?:19|20)?\d\d", said) or re.fullmatch(r"\d{2,3}(?: \d{3})+", said):
            return 0
        return 1 if said[0] in "+(0" else None
    if kind == EMAIL:
        return 1 if re.search(r"[a-z]{2,6}$", said) else 0
    return None


def _by_checksum(kind: str, said: str, before: list[str]) -> int | None:
    if kind == CARD:
        return int(_luhn(re.sub(r"\D", "", said)))
    if kind == ACCOUNT:
        code = said.replace(" ", "")
        return int(int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1)
    return None


def _by_list(kind: str, said: str, before: list[str]) -> int | None:
    """Known given names, issuers of cards and country codes."""
    if kind == NAME:
        return int(re.split("[ -]", said)[0].lower() in GIVEN_NAMES)
    if kind == CARD:
        return int(said[0] in "3456")
    return None


def _by_cue(kind: str, said: str, before: list[str]) -> int | None:
    """The nearest word that announces this kind of data, or something else."""
    for word in reversed(before):
        if word in CUES[kind] or word in OTHER_CUES:
            return int(word in CUES[kind])
    return None


LABELERS = (_by_form, _by_checksum, _by_list, _by_cue)


def votes(text: str, span: Span) -> str:
    """One character per labeler: 1, 0 or - for no say."""
    said, before = text[span.start : span.end], _words_around(text, span)[0]
    return "".join("-" if v is None else str(v) for v in (labeler(span.kind, said, before) for labeler in LABELERS))


def features(text: str, span: Span) -> list[str]:
    """What the classifier sees: words around the span, its shape and known parts, each for its kind."""
    before, after = _words_around(text, span)
    said = text[span.start : span.end]
    shape = re.sub(r"\d", "9", re.sub(r"[a-zß-ÿ]+", "a", re.sub(r"[A-ZÀ-Þ]", "A", said)))
    kind = _group(span)
    return [
        kind, *(f"{kind} < {w}" for w in before), *(f"{kind} > {w}" for w in after), f"{kind} = {shape[:40]}", f"{kind} : {said.split()[0].lower()[:20]}",
        *(f"{kind} {i}{v}" for i, v in enumerate(votes(text, span)) if v != "-"),
    ]


def likelihoods(counts: dict[tuple[str, str], int], rounds: int = 50) -> tuple[dict[tuple[str, str], float], np.ndarray]:
    """How likely spans of each group and votes are personal data, and each labeler's rates of saying yes
    to what is not and to what is.

    ``counts`` has the spans of each ``(group, votes)``. Expectation-maximisation for labelers that err
    independently; before any votes are seen a labeler is held to be right four times out of five, and a fifth
    of the proposals to be personal data.
    """
    keys = sorted(counts)
    groups = sorted({g for g, _ in keys})
    n = np.array([counts[k] for k in keys], float)
    group = np.array([groups.index(g) for g, _ in keys], int)
    said = np.array([[{"1": 1.0, "0": 0.0, "-": np.nan}[v] for v in votes] for _, votes in keys]).reshape(len(keys), -1)
    spoke, yes = ~np.isnan(said), said == 1
    share, rates = np.full(len(groups), 0.2), np.tile([[0.2], [0.8]], said.shape[1])
    likely = np.empty(0)
    for _ in range(rounds):
        logs = [np.where(spoke, np.where(yes, np.log(r), np.log(1 - r)), 0.0).sum(axis=1) for r in rates]
        odds = logs[1] - logs[0] + np.log(share / (1 - share))[group]
        likely = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        share = (np.bincount(group, n * likely, len(groups)) + 2) / (np.bincount(group, n, len(groups)) + 10)
        weights = np.stack([n * (1 - likely), n * likely])
        rates = (weights @ (spoke & yes) + np.array([[4.0], [16.0]])) / (weights @ spoke + 20)
    return dict(zip(keys, likely.tolist())), rates


@dataclass
class SpanClassifier:
    """Logistic regression on hashed features."""

    weights: np.ndarray
    BITS = 14

    @classmethod
    def _places(cls, features: list[str]) -> list[int]:
        return [zlib.crc32(f.encode()) & ((1 << cls.BITS) - 1) for f in features]

    @classmethod
    def fit(cls, rows: list[list[str]], likely: np.ndarray, steps: int = 300) -> SpanClassifier:
        """Learn likelihoods in place of labels, by gradient descent with momentum."""
        weights, speed = np.zeros(1 << cls.BITS), np.zeros(1 << cls.BITS)
        if rows:
            places = [cls._places(r) for r in rows]
            row, place = np.repeat(np.arange(len(rows)), [len(p) for p in places]), np.concatenate(places)
            seen = np.bincount(place, minlength=len(weights)) + 1.0
            for _ in range(steps):
                error = likely - 1 / (1 + np.exp(-np.bincount(row, weights[place], len(rows))))
                slope = np.bincount(place, error[row], len(weights)) / seen - 1e-3 * weights
                speed = 0.9 * speed + 0.2 * slope
                weights += speed
        return cls(weights)

    def likelihood(self, features: list[str]) -> float:
        return float(1 / (1 + np.exp(-self.weights[self._places(features)].sum())))


def _voted(sample_spans: int):
    """The spans of each group and votes that the task saw, counted; and of each group those with the least
    hashes, with their features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, picked = Counter(), {}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                plain = plain_spans(text)
                for span in plain + proposals(text, plain):
                    group, said = _group(span), votes(text, span)
                    counts[group, said] += 1
                    place, own = zlib.crc32(text[max(0, span.start - 40) : span.end + 30].encode()), picked.setdefault(group, [])
                    if len(own) < sample_spans or place < -own[0][0]:
                        heapq.heappush(own, (-place, said, features(text, span)))
                        if len(own) > sample_spans:
                            heapq.heappop(own)
        rows = [(group, said, n, None, None) for (group, said), n in counts.items()]
        rows += [(group, said, None, -place, seen) for group, own in picked.items() for place, said, seen in own]
        columns = zip(*rows) if rows else ((),) * 5
        types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["group", "votes", "n", "place", "features"])

    return run


def fit(documents: DataFrame, sample_spans: int = SAMPLE_SPANS) -> SpanClassifier:
    """Learn from the votes on all spans of ``documents``; the classifier then trains on at most
    ``sample_spans`` spans of each kind, strict and loose, picked by a hash of their surroundings."""
    spans = checkpointed(documents.select("text").where("text <> ''").mapInArrow(_voted(sample_spans), "group string, votes string, n bigint, place bigint, features array<string>"))
    counts = {(r.group, r.votes): r.n for r in spans.where("n is not null").groupBy("group", "votes").agg(F.sum("n").alias("n")).collect()}
    if not counts:
        return SpanClassifier.fit([], np.empty(0))
    likely, _ = likelihoods(counts)
    order = [F.col("place"), F.col("votes"), F.col("features")]
    sample = sorted(best_of_each(spans.where("n is null"), "group", order, sample_spans).select("group", "rank", "votes", "features").collect())
    return SpanClassifier.fit([r.features for r in sample], np.array([likely[r.group, r.votes] for r in sample]))


def find_spans(text: str | None, classifier: SpanClassifier) -> tuple[list[Span], list[Span]]:
    """The plain spans, and all spans with the proposals that the classifier takes for personal data, both by
    kind and start. Null text has none."""
    if not text:
        return [], []
    plain = plain_spans(text)
    added = [s for s in proposals(text, plain) if classifier.likelihood(features(text, s)) > LIKELY]
    return plain, sorted(plain + added, key=lambda s: (KINDS.index(s.kind), s.start))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_documents(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Per document: doc_id, the number of plain finds of each kind, ``base`` (those finds) and
    ``spans`` (all finds), listed as ``kind:start:end`` in code points, end exclusive.

    Null and empty texts have no finds; repeated rows are scanned each for itself; other columns are ignored.
    """
    counts = [f"n_{kind}" for kind in PLAIN_KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t, classifier) for t in batch.column("text").to_pylist()]
            columns = [pa.array([sum(s.kind == kind for s in base) for base, _ in found], pa.int64()) for kind in PLAIN_KINDS]
            columns += [pa.array([_listed(f[i]) for f in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *counts, "base", "spans"])

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, {', '.join(f'{c} bigint' for c in counts)}, base string, spans string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def redacted(text: str | None, classifier: SpanClassifier, mark: str = "[{}]") -> str | None:
    """``text`` with each find replaced by its kind; null stays null."""
    parts, at = [], 0
    for span in sorted(find_spans(text, classifier)[1], key=lambda s: s.start):
        if span.start >= at:
            parts += [text[at : span.start], mark.format(span.kind)]
        at = max(at, span.end)
    return "".join([*parts, text[at:]]) if text else text


def redact_documents(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``documents`` with all finds in ``text`` replaced; every row and column stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([redacted(t, classifier) for t in batch.column(at).to_pylist()], pa.string()))

    return documents.mapInArrow(run, documents.schema)
