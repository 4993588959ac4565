"""Compression-based novelty scoring of a string against its context and common identifiers.

Character entropy cannot distinguish `defaultConnectionTimeout2` from a secret key. A Zstandard
compressor with a dictionary of identifier words and nearby text can: it encodes the identifier as a
few cheap back-references, but must encode every character of the key as a literal.
"""

import math
import random
from collections.abc import Iterable

import zstandard

# Words commonly found in identifiers, config settings and placeholder credentials.
IDENTIFIER_WORDS = """
    access account address admin algorithm application argument attribute authentication
    authorization base64 bearer bucket buffer builder cache callback certificate change changeme
    channel check class client cluster column command config configuration connection constant
    container content context control cookie count create credentials current custom data database
    decode default delete development directory document domain dummy element empty enable encode
    encrypted encryption endpoint environment error event example expired external factory field
    file filter format from function generate global group handler hash header here hidden host
    identifier index information input insert instance internal invalid key length level list load
    local location login manager master message method missing model module name network number
    object options output parameter password path placeholder policy primary private process
    production profile project properties provider public random read redacted reference refresh
    remote replace repository request required resource response result sample secret secure
    security server service session settings shared signature source staging state status storage
    store string system table target template temporary test timeout token type undefined unknown
    update user username valid value variable version write your
""".split()

# Keyboard sequences commonly typed as placeholder values.
_KEYBOARD_SEQUENCES = (
    "0123456789",
    "1234567890",
    "abcdefghijklmnopqrstuvwxyz",
    "qwertyuiopasdfghjkl",
)

# Entropy of a random digit. A string with a smaller alphabet is not a secret key, in any order.
_MIN_BYTES_PER_CHARACTER = math.log2(10) / 8

_CONTEXT_CHARACTERS = 1024


class NoveltyScorer:
    """Scores strings against their surrounding context and a dictionary of `identifiers`."""

    def __init__(self, identifiers: Iterable[str] = IDENTIFIER_WORDS):
        words = [*identifiers, *_KEYBOARD_SEQUENCES]
        case_variants = [
            "_".join(words),
            "-".join(words),
            "_".join(words).upper(),
            "".join(word[:1].upper() + word[1:] for word in words),
        ]
        self._identifiers = " ".join(case_variants).encode()
        self._parameters = zstandard.ZstdCompressionParameters(
            window_log=17,
            hash_log=13,
            chain_log=14,
            search_log=4,
            min_match=4,
            strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False,
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed size of `text[start:end]` relative to a shuffled copy.

        Shuffling does not affect how well a random string compresses, so it scores about 1
        regardless of length and alphabet. Other occurrences of the string are removed from the
        context; otherwise a key pasted twice would compress well and go undetected.
        """
        candidate = text[start:end]
        context = text[max(0, start - _CONTEXT_CHARACTERS) : end + _CONTEXT_CHARACTERS]
        compress = self._primed(context.replace(candidate, " ")).compress
        shuffled = "".join(random.Random(0).sample(candidate, len(candidate)))
        # Start every frame with a known prefix so the fixed block overhead cancels out.
        prefix = self._identifiers[:64] + b"\0"
        prefix_size, candidate_size, shuffled_size = (
            len(compress(prefix + string.encode()))
            for string in ("", candidate, shuffled)
        )
        baseline_size = max(
            shuffled_size - prefix_size, _MIN_BYTES_PER_CHARACTER * len(candidate)
        )
        return (candidate_size - prefix_size) / baseline_size

    def _primed(self, context: str) -> zstandard.ZstdCompressor:
        dict_content = self._identifiers + context.encode()
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=self._parameters
        )
