"""Secrets in text: fixed patterns, and formats learned from the credentials they find."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeset.session import materialize

#: Kinds of secrets in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNMENT = re.compile(ASSIGN, re.ASCII)
#: Shortest string that can be judged by its format.
SHORTEST = 8
RUN = r"[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST
RUNS = re.compile(RUN)
#: What lies between signs that may belong to a credential or part it from its neighbours.
PARTS = re.compile(r"[A-Za-z0-9+_-]+")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: How much likelier, as a natural logarithm, a string must be as a credential than as ordinary text, at least.
EVIDENCE = log(1e6)
#: Evidence that parts on both sides of a sign must each add to count as one credential.
JOINED = 4.0
#: Characters of a string that a format is learned from, and harmless strings that a task remembers.
LEARNED, REMEMBERED = 200, 200_000

Span = tuple[str, int, int]


class FormatAutomaton:
    """A probabilistic automaton inferred from strings by merging compatible states.

    The strings form a prefix tree whose states count how often they are
    reached, left by each character and ended in.  Going outwards from the
    root, each state is merged into the most similar earlier state whose relative
    frequencies, and those of all that follows, do not differ significantly
    (Hoeffding's bound at level ``alpha``); where there is none, it stays a state.
    """

    def __init__(self, strings: Sequence[str], alpha: float = 0.05) -> None:
        self.bound = sqrt(0.5 * log(2 / alpha))
        self.reached, self.ended, self.next = [0], [0], [{}]
        counts = Counter("".join(strings))
        self.share = {char: count / counts.total() for char, count in counts.items()}
        for string in strings:
            at = 0
            self.reached[0] += 1
            for char in string:
                if char not in self.next[at]:
                    self.next[at][char] = [len(self.next), 0]
                    self.reached.append(0)
                    self.ended.append(0)
                    self.next.append({})
                edge = self.next[at][char]
                edge[1] += 1
                at = edge[0]
                self.reached[at] += 1
            self.ended[at] += 1
        kept, border = [0], [(0, char) for char in sorted(self.next[0])]
        while border:
            source, char = border.pop(0)
            state = self.next[source][char][0]
            if state in kept:
                continue
            match = min((old for old in kept if self._compatible(old, state)), default=None,
                        key=lambda old: self._distance(old, state))
            if match is None:
                kept.append(state)
                border += [(state, c) for c in sorted(self.next[state])]
            else:
                self.next[source][char][0] = match
                self._fold(match, state)
                border += [(old, c) for old in kept for c in sorted(self.next[old])
                           if self.next[old][c][0] not in kept and (old, c) not in border]
        self.states = len(kept)

    def _differs(self, k1: int, n1: int, k2: int, n2: int) -> bool:
        return abs(k1 / n1 - k2 / n2) > self.bound * (1 / sqrt(n1) + 1 / sqrt(n2))

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n1, n2 = self.reached[a], self.reached[b]
            if self._differs(self.ended[a], n1, self.ended[b], n2):
                return False
            for char in self.next[a].keys() | self.next[b].keys():
                one, two = self.next[a].get(char), self.next[b].get(char)
                if self._differs(one[1] if one else 0, n1, two[1] if two else 0, n2):
                    return False
                if one and two:
                    pairs.append((one[0], two[0]))
        return True

    def _distance(self, a: int, b: int) -> float:
        """Sum of the differences in relative frequency of the next characters."""
        share = [{char: count / self.reached[s] for char, (_, count) in self.next[s].items()} for s in (a, b)]
        return sum(abs(share[0].get(c, 0) - share[1].get(c, 0)) for c in share[0].keys() | share[1].keys())

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.reached[into] += self.reached[state]
            self.ended[into] += self.ended[state]
            for char, (target, count) in self.next[state].items():
                if char in self.next[into]:
                    self.next[into][char][1] += count
                    pairs.append((self.next[into][char][0], target))
                else:
                    self.next[into][char] = [target, count]

    def follow(self, string: str, at: int = 0) -> tuple[float, int]:
        """Log-probability of the characters of a string from a state on, and the state they lead to.

        The more different characters follow a state, the more its frequencies
        are mixed with those of all strings (Witten and Bell's rule).  Characters
        never seen at a state lead back to the start.
        """
        total = 0.0
        for char in string:
            edges = self.next[at]
            edge, unseen = edges.get(char), len(edges) + 1
            total += log(((edge[1] if edge else 0) + unseen * self.share.get(char, 0.001)) / (self.reached[at] + unseen))
            at = edge[0] if edge else 0
        return total, at

    def likelihood(self, string: str) -> float:
        """Mean log-probability per character."""
        return self.follow(string)[0] / max(1, len(string))


class SecretFormats:
    """Automata of credentials and of ordinary strings, which tell how far a string speaks for either."""

    def __init__(self, credentials: Sequence[str], ordinary: Sequence[str]) -> None:
        """Learn the automata, that of credentials from two thirds, whose rest tells how clearly these stand out."""
        self.secret = self.plain = None
        self.harmless: set[str] = set()
        self.shortest = SHORTEST
        if len(credentials) < 3 or len(ordinary) < 3:
            return  # too few to learn a format: nothing is added to the fixed patterns
        self.secret = FormatAutomaton([s for k, s in enumerate(credentials) if k % 3])
        self.plain = FormatAutomaton(ordinary)
        likely = sorted(self.secret.likelihood(s) for s in credentials[::3])
        self.least = likely[len(likely) // 100] - 0.25
        # length is part of a format: nearly all credentials have this many characters or more
        self.shortest = max(SHORTEST, sorted(map(len, credentials))[len(credentials) // 100])
        clear = sorted(self.secret.follow(s)[0] - self.plain.follow(s)[0] for s in credentials[::3])
        self.evidence = max(EVIDENCE, 0.75 * clear[len(clear) // 20])

    def secrets_in(self, run: str) -> list[tuple[int, int]]:
        """Start and end of all that looks like a learned credential in an unbroken run of credential characters.

        Signs such as slashes and dots can belong to a credential or part it
        from others.  So the evidence is summed up part by part: a part goes on
        with those before it while they speak for a credential, and what lies
        behind the highest sum is judged anew.
        """
        if self.secret is None or len(run) < self.shortest:
            return []
        found, start, end, best, total, read, states = [], 0, 0, 0.0, 0.0, 0, (0, 0)

        def close() -> None:
            if best >= self.evidence and end - start >= self.shortest and self.secret.likelihood(run[start:end]) >= self.least:
                found.append((start, end))

        for part in PARTS.finditer(run):
            if total > JOINED:
                (secret, a), (plain, b) = (side.follow(run[read:part.end()], state)
                                           for side, state in zip((self.secret, self.plain), states))
                if secret - plain > JOINED:
                    total, read, states = total + secret - plain, part.end(), (a, b)
                    end, best = read, total
                    continue
                close()
            (secret, a), (plain, b) = self.secret.follow(part[0]), self.plain.follow(part[0])
            start, (end, best), total, read, states = part.start(), (part.end(), secret - plain), secret - plain, part.end(), (a, b)
        close()
        return found


def learn_formats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", limit: int = 1000,
                  sample: int = 2000) -> SecretFormats:
    """Learn secret formats from the credentials that the fixed patterns label in the documents.

    At most ``limit`` different credentials of all documents are used.  Ordinary
    strings come from ``sample`` documents: at most ``limit`` each of those with
    digits, with capitals and with neither, as the first two are rare but nearest
    to credentials.  Those with the smallest hashes are taken, and of each its
    first ``LEARNED`` characters.
    """
    def strings(rows: DataFrame, pattern: str) -> DataFrame:
        # the outer form keeps Spark from searching each text twice, first for whether it has a match
        found = rows.select(F.explode_outer(F.regexp_extract_all(text_column, F.lit(pattern), F.lit(0))).alias("s"))
        value = F.regexp_extract("s", ASSIGN, 2)
        return found.select(F.left(F.when(value != "", value).otherwise(F.col("s")), F.lit(LEARNED)).alias("string"),
                            (value != "").alias("assigned")).where(F.length("string") >= SHORTEST)

    def chosen(rows: DataFrame, count: int) -> list[str]:  # at most ``count`` short strings
        return [r.string for r in rows.select("string").distinct().orderBy(F.xxhash64("string"), "string").limit(count).collect()]

    credentials = chosen(strings(docs, f"{ASSIGN}|{ACCESS.pattern}|{HEX.pattern}"), limit)
    key = F.col(id_column)
    some = docs.select(key.alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample).distinct()
    words = materialize(strings(docs.join(F.broadcast(some), key == some.id, "left_semi"), f"{ASSIGN}|{RUN}").where(
        ~F.col("assigned") & ~F.col("string").rlike(f"{ACCESS.pattern}|{HEX.pattern}")).select("string").distinct(), "words")
    digits, capitals = F.col("string").rlike("[0-9]"), F.col("string").rlike("[A-Z]")
    kinds = [digits, ~digits & capitals, ~digits & ~capitals]
    return SecretFormats(credentials, [s for kind in kinds for s in chosen(words.where(kind), limit)])


def find_secrets(text: str, formats: SecretFormats | None = None) -> list[Span]:
    """Spans ``(kind, start, end)`` of all secrets in a text, by start and then kind.

    ``assign`` is a value of 8 characters or more given to a credential's name,
    ``access`` a cloud access key, ``hex`` a run of 32 or more hexadecimal
    digits, ``format`` anything else of 8 characters or more that looks like the
    learned credentials and is as long, also beside these in one unbroken run.
    Positions are code points, the end exclusive.
    """
    spans: list[Span] = []
    if ":" in text or "=" in text:
        spans = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    others, assigned = [], spans
    shortest = 16 if formats is None else min(16, formats.shortest)  # of any kind that is sought here
    harmless = formats.harmless if formats is not None and not assigned else set()
    for run in RUNS.finditer(text):
        string = run[0]
        if string in harmless or len(string) < shortest:
            continue
        start, end = run.span()
        fixed = []
        if end - start >= 16:
            fixed = [("access", start + m.start(), start + m.end()) for m in ACCESS.finditer(string)]
            fixed += [("hex", start + m.start(), start + m.end()) for m in HEX.finditer(string)]
            others += fixed
        if formats is None:
            continue
        taken = fixed + [s for s in assigned if s[1] < end and start < s[2]] if assigned else fixed
        if not taken:
            found = formats.secrets_in(string)
            others += [("format", start + a, start + b) for a, b in found]
            if not found and not assigned:
                if len(harmless) >= REMEMBERED:
                    harmless.clear()
                harmless.add(string)
            continue
        at = start
        for a, b in [*sorted((a, b) for _, a, b in taken), (end, end)]:  # what lies between the fixed spans
            others += [("format", at + x, at + y) for x, y in formats.secrets_in(text[at:max(at, a)])]
            at = max(at, b)
    return sorted(spans + others, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, formats: SecretFormats | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """All secrets of every document: ``doc_id, spans``, one row per input row.

    A null text counts as empty; documents without secrets have an empty list;
    very long texts are read whole; repeated rows get equal results; an empty
    table gives an empty result; other columns are ignored.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text.as_py() or "", formats)]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, spans)], ["doc_id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")
