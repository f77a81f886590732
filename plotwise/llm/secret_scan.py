"""Credentials in texts: known forms, and strings too random to be words.

Known forms are assignments (``password = ...``), access keys and long hex runs.
Beyond them, every run of 20 or more key characters is cut into overlapping pieces,
and a window slides over each piece.  The window's Shannon entropy is kept up to date
from the counts of the character that leaves and the one that enters.  A run is
reported when some window is more random than its character class allows and no
allow-list pattern explains it.  A word such as "example" explains only the part between
separators that it stands in; what lies before and after is judged like a run of its own.
Everything is column expressions.

Null and empty texts have no secrets.  Spans count code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
RANDOM = r"[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
PIECE = 256
#: Bits per character that a window must exceed, for runs of hex digits, of letters and digits, and of all key characters.
LIMITS = {"hex": 3.2, "alnum": 3.75, "base64": 3.9}
#: Matches that are placed together; the rest of a text's matches is then not copied for each.
BLOCK = 200
#: Runs that look random but are not secrets: words joined by marks, one letter case without digits, paths, UUIDs, numbers.
ALLOWED = (
    r"^[A-Za-z]?[a-z]*(?:[-_/+=][A-Za-z]?[a-z]*)*+$",
    r"^[A-Z]+(?:[-_/+=][A-Z]*)*+$",
    r"^[0-9_/+=-]+$",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)
#: Parts of a run, between separators, that a word marks as made up.
MADE_UP = r"(?i)(?:^|[-_/+=]|(?<=[-_/+=]))[a-z0-9]*?(?:example|placeholder|x{6}|your(?=[-_]))[a-z0-9]*[-_/+=]?"


def found(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, match)."""
    return _placed(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def _placed(gaps: Column, matches: Column) -> Column:
    """Matches with their places, from the texts between them.

    Matches are placed within blocks of ``BLOCK`` first, and blocks within the text then.
    """
    pairs = F.zip_with(
        F.slice(gaps, 1, F.size(matches)),
        matches,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")),
    )
    placed = "array<struct<start:int,end:int,match:string>>"
    none = F.array().cast(placed)

    def add(seen: Column, one: Column) -> Column:
        start = F.coalesce(F.try_element_at(seen, F.lit(-1))["end"], F.lit(0)) + one["gap"]
        item = F.struct(start.alias("start"), (start + F.length(one["match"])).alias("end"), one["match"].alias("match"))
        return F.concat(seen, F.array(item))

    def move(block: Column, by: Column) -> Column:
        return F.transform(block, lambda m: F.struct((m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["match"].alias("match")))

    def append(done: Column, block: Column) -> Column:
        before = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0))
        end = before + F.element_at(block, -1)["end"]
        return F.concat(done, F.array(F.struct(end.alias("end"), before.alias("before"))))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK)), lambda b: F.aggregate(F.slice(pairs, (b * BLOCK + 1).cast("int"), BLOCK), none, add))
    many = F.aggregate(F.array(blocks), none, lambda _, bs: F.flatten(F.zip_with(
        bs, F.aggregate(bs, F.array().cast("array<struct<end:int,before:int>>"), append), lambda block, at: move(block, at["before"]))))
    few = F.aggregate(pairs, none, add)
    return F.when(F.size(matches) > BLOCK, many).when(F.size(matches) > 0, few).otherwise(none)


def _part(count: Column) -> Column:
    """A character's share of the entropy sum, for its count in the window."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _count(text: Column, char: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, char, F.lit("")))


def peak_entropy(piece: Column, window: int = WINDOW) -> Column:
    """Highest entropy, in bits per character, of any window of the piece.

    The start state counts the first window; each step takes the leaving character
    out of the sum and puts the entering one in.
    """
    first = F.substring(piece, 1, window)
    start = F.aggregate(
        F.array_distinct(F.split(first, "")), F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(_part(_count(first, c)))
    )

    def slide(state: Column, i: Column) -> Column:
        held = F.substr(piece, i, F.lit(window))
        kept = F.substr(held, F.lit(2))
        leaves, enters = F.substr(held, F.lit(1), F.lit(1)), F.substr(piece, i + window, F.lit(1))
        out, into = _count(kept, leaves), _count(kept, enters)
        total = state["total"] - _part(out + 1) + _part(out) + _part(into + 1) - _part(into)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    steps = F.when(F.length(piece) > window, F.sequence(F.lit(1), F.length(piece) - window)).otherwise(
        F.array().cast("array<int>")
    )
    least = F.aggregate(steps, F.struct(start.alias("total"), start.alias("least")), slide, lambda s: s["least"])
    return F.log2(F.lit(float(window))) - least / window


def is_random(run: Column) -> Column:
    """Whether a run, or what made-up parts leave of it, is too random."""
    return F.exists(F.split(run, MADE_UP, -1), _is_random)


def _is_random(run: Column) -> Column:
    """Whether some window of a run is too random for its class and no allow-list pattern fits."""
    limit = (
        F.when(run.rlike("^[0-9a-fA-F]+$"), LIMITS["hex"])
        .when(run.rlike("^[0-9A-Za-z]+$"), LIMITS["alnum"])
        .otherwise(LIMITS["base64"])
    )
    overlapping = rf"(?=([A-Za-z0-9+/_=-]{{{WINDOW},{PIECE + WINDOW - 1}}}))[A-Za-z0-9+/_=-]{{1,{PIECE}}}"
    pieces = F.regexp_extract_all(run, F.lit(overlapping), F.lit(1))
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | run.rlike(pattern)
    return ~allowed & F.exists(pieces, lambda p: peak_entropy(p) > limit)


def scan(docs: DataFrame, column: str = "text") -> DataFrame:
    """Adds ``secrets``: spans (start, end, kind) by start, then kind as listed.

    Kinds: 0 assign, 1 access, 2 hex, 3 random.  All columns of ``docs`` stay; an own
    column named ``secrets`` or starting with ``_secret_`` is replaced.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    raw = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": RANDOM}
    # Matching and placing are separate projections, so no pattern runs twice.
    out = docs.withColumns({f"_secret_{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in raw.items()})
    out = out.withColumns(
        {
            f"_secret_{k}": F.when(
                F.size(f"_secret_{k}") > 0, _placed(F.split(text, p, -1), F.col(f"_secret_{k}"))
            ).otherwise(F.array().cast("array<struct<start:int,end:int,match:string>>"))
            for k, p in raw.items()
        }
    )
    keep = {
        "assign": lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 1)) >= 6,
        "access": lambda m: F.length(m["match"]) >= 20,
        "hex": lambda m: F.lit(True),
        "random": lambda m: is_random(m["match"]),
    }

    def spans(number: int, kind: str) -> Column:
        return F.transform(
            F.filter(f"_secret_{kind}", keep[kind]),
            lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end")),
        )

    merged = F.array_sort(F.concat(*[spans(i, k) for i, k in enumerate(raw)]))
    return out.withColumn("secrets", merged).drop(*[f"_secret_{k}" for k in raw])


KINDS = ("assign", "access", "hex", "random")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def redact(docs: DataFrame, column: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows with every secret in the text replaced by a mark.

    Overlapping secrets get one mark.  Texts without secrets, nulls included, stay.
    """
    text = F.col(column)
    pieces = F.aggregate(
        F.col("secrets"),
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, x: F.when(
            x["start"] >= s["at"],
            F.struct(
                F.concat(s["done"], F.substr(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mark)).alias("done"),
                x["end"].alias("at"),
            ),
        ).otherwise(F.struct(s["done"].alias("done"), F.greatest(s["at"], x["end"]).alias("at"))),
        lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1)),
    )
    found_in = scan(docs, column)
    return found_in.withColumn(column, F.when(F.size("secrets") > 0, pieces).otherwise(text)).drop("secrets")
