"""Order MinHash: text fingerprints that are sensitive to both edits and reordering.

A text is represented by its token k-mers, each tagged with its occurrence number. For each of several random
permutations, the lowest-ranked k-mers are selected, sorted by text position and hashed together (Marçais,
DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance").

The permutations are rotations of a single hash ring. Each is uniformly random, but they all share one sort.
Everything is a column expression, so there is no shuffle and no Python on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.common.documents import bind_once, read_corpus

# Thai, Lao and East Asian scripts do not separate words with spaces, so each of their characters is a token.
_UNSPACED_SCRIPT_RANGES = r"฀-໿⺀-鿿"
TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}+|[{_UNSPACED_SCRIPT_RANGES}]"

_HEX_DIGITS = 8
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash sketch of ``tuples`` hashes, each covering ``tuple_size`` k-mers of ``kmer_tokens`` tokens."""

    kmer_tokens: int = 2
    tuple_size: int = 2
    tuples: int = 64
    seed: int = 0

    def fingerprint(self, text: Column) -> Column:
        """Return eight hex digits per tuple. Text shorter than a k-mer, including null or empty text, is one k-mer."""
        tokens = F.regexp_extract_all(
            F.coalesce(text.cast("string"), F.lit("")), F.lit(TOKEN_PATTERN), 0
        )
        hashes = bind_once(
            bind_once(bind_once(tokens, self._kmers), self._circle), self._tuple_hashes
        )
        digits = F.transform(
            hashes,
            lambda value: F.lpad(
                F.hex(F.shiftrightunsigned(value, 32)), _HEX_DIGITS, "0"
            ),
        )
        return F.lower(F.array_join(digits, ""))

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints in [0, 1]: ``matching tuple fraction ** (1 / tuple_size)``.

        This estimates the weighted Jaccard similarity of the k-mers when both texts have them in the same order, and
        drops below it as the orders diverge.
        """
        starts = F.sequence(
            F.lit(1), F.lit(self.tuples * _HEX_DIGITS), F.lit(_HEX_DIGITS)
        )

        def count_matching_tuples(pair: Column) -> Column:
            width = F.lit(_HEX_DIGITS)
            return F.size(
                F.filter(
                    starts,
                    lambda pos: pair[0].substr(pos, width)
                    == pair[1].substr(pos, width),
                )
            )

        num_matches = bind_once(
            F.array(left.cast("binary"), right.cast("binary")), count_matching_tuples
        )
        return F.pow(num_matches / self.tuples, 1 / self.tuple_size)

    def _kmers(self, tokens: Column) -> Column:
        """Return the packed k-mers sorted by hash, then by position."""

        def hash_kmer(position: Column) -> Column:
            return _pack_hash_position(
                F.xxhash64(
                    *[
                        F.get(tokens, position + offset)
                        for offset in range(self.kmer_tokens)
                    ]
                ),
                position,
            )

        last_start = F.greatest(F.size(tokens) - self.kmer_tokens, F.lit(0))
        return F.sort_array(F.transform(F.sequence(F.lit(0), last_start), hash_kmer))

    def _circle(self, kmers: Column) -> Column:
        """Build the hash ring: rehash each k-mer with its occurrence number and sort by the new hash."""

        def rehash_kmer(kmer: Column, index: Column) -> Column:
            is_repeat = _unpack_hash(F.get(kmers, index - 1)) == _unpack_hash(kmer)
            occurrence = F.when(
                is_repeat, index - count_below(kmers, kmer - _unpack_position(kmer))
            ).otherwise(0)
            return _pack_hash_position(
                F.xxhash64(_unpack_hash(kmer), occurrence, F.lit(self.seed)),
                _unpack_position(kmer),
            )

        return F.sort_array(F.transform(kmers, rehash_kmer))

    def _tuple_hashes(self, ring: Column) -> Column:
        def get_hashes_in_text_order(start: Column) -> Column:
            min_kmers = [
                ring[(start + offset) % F.size(ring)]
                for offset in range(self.tuple_size)
            ]
            pairs = [
                F.struct(
                    _unpack_position(kmer).alias("position"),
                    _unpack_hash(kmer).alias("hash"),
                )
                for kmer in min_kmers
            ]
            return F.sort_array(F.array(*pairs))["hash"]

        spacing = 2**_POSITION_BITS // self.tuples
        rotations = F.sequence(F.lit(0).cast("bigint"), F.lit(self.tuples - 1))
        starts = F.transform(
            rotations,
            lambda rotation: count_below(
                ring, F.shiftleft(rotation * spacing, _POSITION_BITS)
            ),
        )
        return F.transform(
            starts, lambda start: F.xxhash64(get_hashes_in_text_order(start))
        )


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    sketch: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one per entry of ``columns`` (output name to text column).

    Texts with the same tokens get the same fingerprint. Null, empty and blank texts also share a fingerprint.
    """
    columns = columns or {"fingerprint": "text"}
    return docs.withColumns(
        {
            name: sketch.fingerprint(F.col(text_col))
            for name, text_col in columns.items()
        }
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document so that its versions can be compared without reading their text."""
    return with_fingerprints(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = F.floor(F.log2(F.size(sorted_array) + 1)).cast("int")
    return F.aggregate(
        F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )


def _pack_hash_position(hash_value: Column, position: Column) -> Column:
    """Pack the low 32 bits of a hash and a position into one integer, which sorts much faster than a struct."""
    return F.shiftleft(hash_value, _POSITION_BITS) + position


def _unpack_hash(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)
