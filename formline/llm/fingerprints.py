"""Document fingerprints that add up: homomorphic multiset hashes of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each lane modulo a power of two. Sums do not
depend on order, so texts with the same paragraphs are equal, and a paragraph is
inserted or deleted by adding or subtracting its vector.

The vector has two parts. ``identity`` lanes hash the whole paragraph and decide
equality. ``likeness`` lanes count, for each bit of a hash, in how many of the
paragraph's short runs of words the bit is set; from two texts' counts follows an
estimate of how many runs they share. The hashes are fast ones, made to tell
texts apart and not to withstand forgery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lanes for equality, each modulo 2^32; one 64-bit hash fills two.
IDENTITY_HASHES = 8
LANE = (1 << 32) - 1
#: Three counters share a long, each modulo 2^20 and with a bit left for the carry.
COUNTER_BITS, COUNTER_GAP, COUNTER_LONGS = 20, 21, 21
BITS = sum(1 << (COUNTER_GAP * i) for i in range(3))
KEPT = sum(((1 << COUNTER_BITS) - 1) << (COUNTER_GAP * i) for i in range(3))
#: A run ends after a word whose last byte is one of these, about every fourth, so that runs line up again after an edit.
LAST = "".join(rf"\x{byte:02X}" for byte in range(33, 256) if byte * 37 % 64 < 16)
#: Words in a run where no such word comes.
LONGEST_RUN = 32
WHITE = r"\x20\x09-\x0D"
RUN = rf"(?:[^{WHITE}]++(?<![{LAST}])[{WHITE}]++){{0,{LONGEST_RUN - 1}}}[^{WHITE}]++[{WHITE}]*+"


def _added(left: Column, right: Column, mask: int) -> Column:
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(mask)))


def paragraph_identity(paragraph: Column) -> Column:
    """The identity lanes of one paragraph."""
    hashes = [F.xxhash64(F.lit(seed), paragraph) for seed in range(IDENTITY_HASHES)]
    return F.array(*(part for h in hashes for part in (h.bitwiseAND(F.lit(LANE)), F.shiftrightunsigned(h, 32))))


def _counted(totals: Column, bits: Column) -> Column:
    places = F.array(*map(F.lit, range(COUNTER_LONGS)))

    def add(total: Column, place: Column) -> Column:
        one = F.call_function("shiftrightunsigned", bits, place).bitwiseAND(F.lit(BITS))
        return (total + one).bitwiseAND(F.lit(KEPT))

    return F.zip_with(totals, places, add)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: ``identity`` and ``likeness`` lanes.

    Null counts as empty, and like blank lines it adds nothing, so its lanes are 0.
    The first likeness counter counts every run.
    """
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    written = F.filter(paragraphs, lambda p: p != "")
    zero = F.array(*[F.lit(0).cast("long")] * (2 * IDENTITY_HASHES))
    identity = F.aggregate(written, zero, lambda total, p: _added(total, paragraph_identity(p), LANE))
    # One character for each byte, so that words of any script end in one of few signs.
    as_bytes = lambda p: F.decode(p.cast("binary"), "ISO-8859-1")
    runs = F.flatten(F.transform(written, lambda p: F.regexp_extract_all(as_bytes(p), F.lit(RUN), F.lit(0))))
    hashes = F.transform(runs, lambda run: F.xxhash64(run).bitwiseOR(F.lit(1)))
    counters = F.aggregate(hashes, F.array(*[F.lit(0).cast("long")] * COUNTER_LONGS), _counted)
    return F.struct(identity.alias("identity"), counters.alias("likeness"))


def combined(left: Column, right: Column) -> Column:
    """Fingerprint of two texts' paragraphs together; also inserts a paragraph."""
    return F.struct(
        _added(left["identity"], right["identity"], LANE).alias("identity"),
        _kept_apart(left["likeness"], right["likeness"], lambda a, b: a + b).alias("likeness"),
    )


def removed(whole: Column, part: Column) -> Column:
    """Fingerprint of a text without the paragraphs that ``part`` is the fingerprint of."""
    borrow = F.lit(sum(1 << (COUNTER_GAP * i + COUNTER_BITS) for i in range(3)))
    identity = F.zip_with(whole["identity"], part["identity"], lambda a, b: (a - b).bitwiseAND(F.lit(LANE)))
    likeness = _kept_apart(whole["likeness"], part["likeness"], lambda a, b: a.bitwiseOR(borrow) - b)
    return F.struct(identity.alias("identity"), likeness.alias("likeness"))


def _kept_apart(left: Column, right: Column, step: Callable[[Column, Column], Column]) -> Column:
    return F.zip_with(left, right, lambda a, b: step(a, b).bitwiseAND(F.lit(KEPT)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share, 0 to 1, of the larger text's word runs that both texts have.

    Runs weigh as often as they repeat. Equal fingerprints give exactly 1. For
    texts that share nothing the estimate scatters around 0 by about 0.1.
    """
    kept = F.lit((1 << COUNTER_BITS) - 1)

    def signs(lanes: Column) -> Column:
        # A random bit that is set in c of n runs sums up to 2c - n when it counts as 1 or -1.
        shifts = F.array(*(F.lit(COUNTER_GAP * i) for i in range(3)))
        count = lambda lane, shift: F.call_function("shiftright", lane, shift).bitwiseAND(kept)
        return F.flatten(F.transform(lanes, lambda lane: F.transform(shifts, lambda s: count(lane, s) * 2 - lanes[0].bitwiseAND(kept))))

    def product(a: Column, b: Column) -> Column:
        # The first counter is the same bit in every run.
        terms = F.slice(F.zip_with(signs(a["likeness"]), signs(b["likeness"]), lambda x, y: (x * y).cast("double")), 2, 3 * COUNTER_LONGS)
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    larger = F.greatest(product(left, left), product(right, right))
    shared = F.when(larger > 0, product(left, right) / larger).otherwise(0.0)
    return F.when(left == right, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), shared)))


def as_text(fingerprints: Column) -> Column:
    """A fingerprint as a hexadecimal string."""
    lanes = lambda name, digits: F.transform(fingerprints[name], lambda lane: F.lpad(F.hex(lane), digits, "0"))
    return F.array_join(F.concat(lanes("identity", 8), lanes("likeness", 16)), "")
