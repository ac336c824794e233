"""Credentials in documents, told apart from copied examples by who has them.

Candidates are found by pattern.  The value of each is hashed, and the hashes
are counted over the whole corpus by distinct repositories and owners.  A
value that many owners have is an example that people copy, and so is one that
fills many repositories of a single owner; one that stays in a few places of
one or two owners looks like a live credential.

Candidates of every kind are reported and masked; the counts only tell live
credentials from examples.

A null text counts as empty.  A null owner or repository counts as one owner
or repository.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.rows import keyed
from leadlens.session import cut_lineage

#: Kinds in order of report: name, pattern, group with the value, least length of the value.
GENERAL = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Public prefixes of providers' keys, signed web tokens and private key blocks.
ISSUED = (
    ("provider", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})", 0, 1),
    ("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 1),
)
KINDS = GENERAL + ISSUED

#: A value that more owners than this have is a copied example.
LIVE_OWNERS = 2
#: So is a value that lies in more repositories than this for each of its owners.
LIVE_REPOS = 10

EXAMPLE, LIVE = "<EXAMPLE>", "<SECRET>"


#: Items of a text that are folded at once: a fold copies what it has gathered at every step.
FOLDED = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, the value being computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array in parts of ``FOLDED`` items."""
    last = F.ceil(F.size(items) / FOLDED).cast("int") - 1
    return F.when(F.size(items) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * FOLDED + 1, F.lit(FOLDED))))


def _matches(text: Column, rank: int) -> Column:
    """Spans of one kind: start, end (code points), kind, and a hash of the value.

    The text between the matches and the matches themselves, laid end to end,
    give the places: first inside each block of matches, then from block to
    block, so the work grows with the text.
    """
    kind, pattern, group, least = KINDS[rank]
    whole, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,rank:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), piece["value"].alias("value"))
        kept = F.coalesce(F.length(piece["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def lay(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct((s.start + state["at"]).alias("start"), (s.end + state["at"]).alias("end"), s["rank"].alias("rank"), s.value.alias("value")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.array_append(state["parts"], moved).alias("parts"))

    folded = _with(pieces, lambda p: F.transform(_blocks(p), lambda block: F.aggregate(block, start, add)))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,rank:int,value:string>>>").alias("parts"))
    return F.when(text.rlike(pattern), F.aggregate(folded, begin, lay, lambda s: F.flatten(s["parts"]))).otherwise(none)


def candidates(text: Column) -> Column:
    """All candidate spans of a text in order of start and kind: start, end, rank of the kind, hash of the value."""
    body = F.coalesce(text, F.lit(""))
    spans = F.array_sort(F.concat(*[_matches(body, rank) for rank in range(len(KINDS))]))
    return F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s["rank"].alias("rank"), F.xxhash64(s.value).alias("value")))


def ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every value: ``value``, ``n_repos``, ``n_owners``.

    Repeats inside one repository are combined before the shuffle, so a value
    that a third of the corpus holds costs its task one row per repository.
    """
    held = found.select("owner", "repo", F.explode("spans.value").alias("value")).groupBy("value", "owner", "repo").agg(F.lit(1).alias("one"))
    by_owner = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repos"))
    return by_owner.groupBy("value").agg(F.sum("repos").alias("n_repos"), F.count(F.lit(1)).alias("n_owners"))


def judge(found: DataFrame) -> DataFrame:
    """Rows of ``found`` with spans that carry ``live``, ``n_owners`` and ``n_repos``.

    ``found`` has row_id, owner, repo and spans, and must be a stored table.
    """
    some = found.where(F.size("spans") > 0)
    each = some.select("row_id", F.inline("spans"))
    known = each.join(ownership(some), "value", "left")
    live = (F.col("n_owners") <= LIVE_OWNERS) & (F.col("n_repos") <= LIVE_REPOS * F.col("n_owners"))
    span = F.struct("start", "end", "rank", live.alias("live"), "n_owners", "n_repos")
    spans = known.groupBy("row_id").agg(F.array_sort(F.collect_list(span)).alias("judged"))
    empty = F.array().cast(spans.schema["judged"].dataType)
    return found.join(spans, "row_id", "left").select(*[c for c in found.columns if c != "spans"], F.coalesce("judged", empty).alias("spans"))


def find_credentials(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", owner: str = "source", repo: str = "doc_id") -> DataFrame:
    """Credentials of every document: ``doc_id`` and ``spans`` (start, end, kind, live, n_owners, n_repos)."""
    found = cut_lineage(keyed(docs, doc_id=doc_id, owner=owner, repo=repo, spans=candidates(F.col(text))))
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    named = F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.get(names, s["rank"]).alias("kind"), s.live.alias("live"), s.n_owners.alias("n_owners"), s.n_repos.alias("n_repos")))
    return judge(found).select("doc_id", named.alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each run of overlapping spans replaced by one mark.

    Each block of spans works on its own part of the text; the parts are
    joined once.
    """

    def block_of(state: Column, block: Column) -> Column:
        far = F.greatest(state["at"], F.array_max(F.transform(block, lambda s: s.end)))
        part = F.struct(F.substring(text, state["at"] + 1, far - state["at"]).alias("body"), state["at"].alias("from"), far.alias("to"))

        def masked(part: Column) -> Column:
            def add(inner: Column, s: Column) -> Column:
                mark = F.when(s.live, LIVE).otherwise(EXAMPLE)
                gap = F.substring(part["body"], inner["at"] - part["from"] + 1, s.start - inner["at"])
                out = F.when(s.start >= inner["at"], F.concat(inner["out"], gap, mark)).otherwise(inner["out"])
                return F.struct(F.greatest(inner["at"], s.end).alias("at"), out.alias("out"))

            out = F.aggregate(block, F.struct(part["from"].alias("at"), F.lit("").alias("out")), add, lambda s: s["out"])
            return F.struct(part["to"].alias("at"), F.array_append(state["parts"], out).alias("parts"))

        return _with(part, masked)

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate(_blocks(spans), begin, block_of, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.coalesce(joined, text)


def mask_credentials(docs: DataFrame, text: str = "text", owner: str = "source", repo: str = "doc_id", length: str = "n_chars") -> DataFrame:
    """``docs`` with credentials replaced in ``text``, and ``length`` brought up to date where it exists.

    Live-looking credentials become ``<SECRET>``, copied examples ``<EXAMPLE>``.
    Only documents with a candidate are stored and joined; the others pass
    straight from the scan.
    """
    pattern = "|".join(f"(?:{k[1]})" for k in KINDS)
    suspect = F.coalesce(F.col(text).rlike(pattern.replace("(?i)", "")) | F.col(text).rlike(KINDS[0][1]), F.lit(False))
    row = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row_id"), F.col(owner).alias("owner"), F.col(repo).alias("repo"), candidates(F.col(text)).alias("spans"), suspect.alias("suspect"))
    stored = cut_lineage(row.where("suspect").drop("suspect"))
    judged = judge(stored.select("row_id", "owner", "repo", "spans")).select("row_id", "spans")
    masked = stored.drop("spans", "owner", "repo").join(judged, "row_id").withColumn("text", _masked(F.col(f"doc.`{text}`"), F.col("spans")))
    new = {text: F.col("text"), length: F.length("text").cast(dict(docs.dtypes).get(length, "long"))}
    changed = masked.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
    return docs.where(~suspect).unionByName(changed)
