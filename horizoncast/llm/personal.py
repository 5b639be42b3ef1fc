"""Personal data: spans found by weak supervision, with DataFrame functions alone.

Patterns propose spans, by their form or by the words before them.  Three labelers vote on each: one checks its format, one looks it
up in a gazetteer, one reads the words before it.  Expectation-maximisation over the
counts of vote combinations estimates how reliable each labeler is and how likely each
combination is to mean personal data.  A logistic span classifier is then trained on
those likelihoods and the span's length, and decides on every span.  Spans of the four
base kinds that pass their checks are personal data whatever the classifier says.
"""

from __future__ import annotations

from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.rows import documents, stored

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "secret", "name"]
GIVEN_NAMES = ("James Mary John Patricia Robert Jennifer Michael Linda William Elizabeth David Barbara Richard Susan "
               "Joseph Jessica Thomas Sarah Charles Karen Hans Ursula Klaus Monika Jürgen Petra Pierre Jean Marie "
               "Nathalie Jacques Isabelle José María Antonio Carmen Juan Ana Carlos Lucía").split()
TITLES = "mrs?|ms|miss|dr|prof|dear|herrn?|frau|monsieur|madame|mme|señora?|sra?"
NO_NAMES = rf"(?i:{TITLES}|sir|sirs|madam|all|customers?|friends?|readers?|team|colleagues?)(?!\p{{L}})"
NAME_WORD = r"\p{Lu}\p{L}*+(?:['’-]\p{Lu}\p{L}*+)*+"
TITLED_NAME = (rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?i:{TITLES}|name:|name is)\.? )(?!{NO_NAMES})"
               rf"(?:\p{{Lu}}\. ?)*+{NAME_WORD}(?: (?:(?:de|la|del|van|von|der|den|di|da) )*+{NAME_WORD}){{0,2}}+")
SECRET_WORDS = "password|passwd|pwd|token|secret|api[ _-]?key|passwort|contraseña"
# Whatever is assigned to a secret's name: within quotes, or up to a blank, the next URL parameter or closing punctuation.
ASSIGNED = rf"(?i:{SECRET_WORDS})[\"']? {{0,2}}[=:] {{0,2}}"
ASSIGNED_SECRET = (rf"(?<=[=:] {{0,2}}[\"']?)(?=\S)(?:(?<={ASSIGNED}\")[^\"\n]++(?=\")|(?<={ASSIGNED}')[^'\n]++(?=')"
                   rf"|(?<={ASSIGNED})(?!\"[^\"\n]*+\"|'[^'\n]*+')(?:[^\s&.,;)\]}}]|[.,;)\]}}](?=\S)|&(?!\w++=))++)")
# Possessive quantifiers, and no start inside a run that failed from its start, keep every
# pattern linear on long texts without changing what it matches.
PATTERNS = [
    ("email", True, r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", True, r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    ("card", True, r"[0-9](?:[ -]?[0-9])++", ""),
    ("phone", True, r"\+[0-9][ ().0-9-]+[0-9]", "+"),
    ("card", False, r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{1,7}(?![0-9])", ""),
    ("secret", False, rf"{ASSIGNED_SECRET}|(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{{16,}}+", ""),
    ("name", False, rf"{TITLED_NAME}|(?<!\p{{L}})(?:{'|'.join(GIVEN_NAMES)}) \p{{Lu}}\p{{Ll}}{{1,40}}+", ""),
]
FORMATS = {"email": r"^[A-Za-z0-9][^@]*@.*\.[A-Za-z]{2,24}$", "ip": r"^(?!0)", "card": r"^[3-6]", "phone": r"^\+[1-9]",
           "secret": r"^(?=.*[0-9].*[0-9])(?=.*[A-Za-z])|^.{1,15}$|^[^0-9]+$", "name": r"^\p{Lu}.*\p{L}{2}$"}
GAZETTEER = {"email": r"\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", "ip": r"^(?!127\.|255\.|0\.)",
             "card": r"^(4|5[1-5]|3[47]|6011|65)", "phone": r"^\+(1|33|34|44|49|39|31|41|43|46|61|81|86|91)",
             "secret": r"^(AKIA|ASIA|ghp_|gho_|sk-|sk_live_|xoxb-|AIza)", "name": rf"^({'|'.join(GIVEN_NAMES)}) "}
CUES = {"email": r"(?i)\b(e-?mail|contact|write to|courriel|correo)\W*$", "ip": r"(?i)\b(ip|host|client|server|from)\W*$",
        "card": r"(?i)\b(card|visa|mastercard|credit|karte|carte|tarjeta)\W*$",
        "phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\W*$",
        "secret": rf"(?i)({SECRET_WORDS})\W*$",
        "name": rf"(?i)\b({TITLES}|name|name is|contact)\W*$"}
COUNTER_CUE = r"(?i)\b(version|order|invoice|isbn|issn|page|figure|commit|build|checksum|sha1|md5|doi)\W*$"
BLOCK = 64
ROUNDS = 50
VOTES = ["by_format", "by_gazetteer", "by_context"]


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _located(text: Column, pattern: str, mark: str) -> Column:
    """Every match of ``pattern``: struct of start, end, value and the text shortly before it.

    Offsets count code points.  They are running sums over the pieces between matches,
    taken in blocks so that a text with very many matches stays cheap.
    """
    def place(found: Column) -> Column:
        def with_pieces(pieces: Column) -> Column:
            gaps = F.zip_with(pieces, F.concat(F.array(F.lit("")), found), lambda p, f: F.length(p) + F.length(f))

            def with_gaps(g: Column) -> Column:
                bases = F.aggregate(
                    F.sequence(F.lit(0), F.floor(F.size(found) / BLOCK).cast("int")), F.array(F.lit(0)),
                    lambda done, b: F.concat(done, F.array(done[b] + _total(F.slice(g, b * BLOCK + 1, F.lit(BLOCK))))))

                def with_bases(base: Column) -> Column:
                    def span(value: Column, i: Column) -> Column:
                        block = F.floor(i / BLOCK).cast("int")
                        start = base[block] + _total(F.slice(g, block * BLOCK + 1, i % BLOCK + 1))
                        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"),
                                        value.alias("value"), F.right(pieces[i], F.lit(40)).alias("before"))
                    return F.transform(found, span)
                return _bind(bases, with_bases)
            return _bind(gaps, with_gaps)
        return _bind(F.split(text, pattern, -1), with_pieces)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.when(text.contains(mark), found) if mark else found
    return F.flatten(F.transform(F.filter(F.array(found), lambda f: F.size(f) > 0), place))


def _luhn(digits: Column) -> Column:
    def value(c: Column, i: Column) -> Column:
        n = c.cast("int") * (1 + i % 2)
        return n - F.when(n > 9, 9).otherwise(0)
    return _total(F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), value)) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    """The checks that a match of a base kind must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{4,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def candidate_spans(text: Column) -> Column:
    """Proposed spans of a text with their labelers' votes (1 yes, 0 no, -1 abstains)."""
    def voted(kind: str, base: bool):
        def spans(s: Column) -> Column:
            vote = lambda pattern, no=0: F.when(s.value.rlike(pattern), 1).otherwise(no)
            context = F.when(s.before.rlike(CUES[kind]), 1).when(s.before.rlike(COUNTER_CUE), 0).otherwise(-1)
            return F.struct(s.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s.end.alias("end"),
                            F.lit(base).alias("base"), vote(FORMATS[kind]).alias(VOTES[0]),
                            vote(GAZETTEER[kind], -1).alias(VOTES[1]), context.alias(VOTES[2]),
                            F.least(F.length(s.value), F.lit(64)).alias("size"))
        return spans

    def proposed(kind: str, base: bool, pattern: str, mark: str) -> Column:
        return F.transform(F.filter(_located(text, pattern, mark), lambda s: _passes(kind, s.value)), voted(kind, base))

    def free(spans: Column) -> Column:  # proposals that overlap a base span add nothing
        return F.filter(spans, lambda s: s.base | ~F.exists(spans, lambda o: o.base & (o.start < s.end) & (s.start < o.end)))
    return _bind(F.array_sort(F.concat(*(proposed(*p) for p in PATTERNS))), free)


def _likelihoods(counts: list) -> list[float]:
    """Chance of personal data for each (kind, votes, count), by expectation-maximisation.

    A labeler that abstains says nothing for or against it.
    """
    prior = {k: 0.7 for k in range(len(KINDS))}
    says = {(v, y, x): {1: 0.7, 0: 0.1, -1: 1.0}[x if y else (1 - x if x >= 0 else x)]
            for v in VOTES for y in (0, 1) for x in (-1, 0, 1)}
    chance: list[float] = []
    for _ in range(ROUNDS):
        chance = []
        for row in counts:
            odds = log(prior[row.kind] / (1 - prior[row.kind]))
            odds += sum(log(says[v, 1, row[v]] / says[v, 0, row[v]]) for v in VOTES)
            chance.append(1 / (1 + exp(-max(-30.0, min(30.0, odds)))))
        for kind in prior:
            mine = [(r["count"], c) for r, c in zip(counts, chance) if r.kind == kind]
            prior[kind] = (7 + sum(n * c for n, c in mine)) / (10 + sum(n for n, _ in mine))
        for v in VOTES:
            for y in (0, 1):
                weight = {x: 1 + sum(r["count"] * (c if y else 1 - c) for r, c in zip(counts, chance) if r[v] == x)
                          for x in (0, 1)}
                says |= {(v, y, x): w / sum(weight.values()) for x, w in weight.items()}
    return chance


def _features(s) -> list[Column]:
    votes = [(s[v] == x).cast("double") for v in VOTES for x in (0, 1)]
    return votes + [(s["kind"] == k).cast("double") for k in range(len(KINDS))] + [s["size"] / F.lit(64.0)]


def fit_span_classifier(candidates: DataFrame, spans: str = "candidates"):
    """Weights of the span classifier, the intercept last; None if there are no proposals.

    Only counts of vote combinations by kind and length leave the cluster: their number is bounded.
    """
    rows = candidates.select(F.explode(spans).alias("s")).select("s.*")
    sizes = rows.groupBy("kind", *VOTES, "size").count().orderBy("kind", *VOTES, "size").collect()
    if not sizes:
        return None
    chance = _likelihoods(sizes)
    table = [(r.kind, *(r[v] for v in VOTES), r["size"], y, r["count"] * (c if y else 1 - c) + 1e-6)
             for r, c in zip(sizes, chance) for y in (0.0, 1.0)]
    frame = candidates.sparkSession.createDataFrame(
        table, f"kind int, {', '.join(f'{v} int' for v in VOTES)}, size int, label double, weight double")
    names = [f"f{i}" for i in range(2 * len(VOTES) + len(KINDS) + 1)]
    frame = frame.select("label", "weight", *(f.alias(n) for f, n in zip(_features(frame), names))).coalesce(1)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(frame)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30).fit(vectors)
    return [*model.coefficients.toArray().tolist(), model.intercept]


def accepted_spans(candidates: Column, weights: list[float] | None) -> Column:
    """The proposed spans that are personal data: base spans, and what the classifier accepts."""
    if weights is None:
        return candidates
    def keep(s: Column) -> Column:
        return s.base | (sum((w * f for w, f in zip(weights, _features(s))), F.lit(weights[-1])) > 0)
    return F.filter(candidates, keep)


def _listed(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s.kind + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s.start, s.end)), ",")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, spans): the personal data of every text, by start, then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` (its place in
    ``KINDS``) and ``base``.  A null text has none.  The texts are read once.
    """
    found = stored(docs.select(doc_id, candidate_spans(F.coalesce(text, F.lit(""))).alias("candidates")), "spans")
    return found.select(doc_id, accepted_spans(F.col("candidates"), fit_span_classifier(found)).alias("spans"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Where spans overlap, the first one's kind stands for all of them.  A null stays null.
    """
    found = docs.withColumn("_spans", candidate_spans(F.coalesce(text, F.lit(""))))
    weights = fit_span_classifier(found.select("_spans"), "_spans")

    def rewrite(spans: Column) -> Column:
        ends = F.aggregate(spans, F.array(F.lit(0)), lambda a, s: F.concat(a, F.array(F.greatest(F.element_at(a, -1), s.end))))

        def pieces(end: Column) -> Column:
            names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
            shown = F.transform(spans, lambda s, i: F.when(s.start < end[i], "").otherwise(
                F.concat(F.substring(F.col(text), end[i] + 1, s.start - end[i]), F.element_at(names, s.kind + 1))))
            return F.concat(F.array_join(shown, ""), F.substring(F.col(text), F.element_at(end, -1) + 1, F.length(text)))
        return _bind(ends, pieces)

    spans = accepted_spans(F.col("_spans"), weights)
    return (found.withColumn("_spans", spans)
            .withColumn(text, F.when(F.size("_spans") > 0, _bind(F.col("_spans"), rewrite)).otherwise(F.col(text)))
            .drop("_spans"))


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds and all spans."""
    found = find_personal_data(documents(spark, source, "doc_id", "text"))
    base = F.filter("spans", lambda s: s.base)
    of_kind = F.transform(base, lambda s: s.kind)
    counts = [(F.size(of_kind) - F.size(F.array_remove(of_kind, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
