"""Token ids of whole texts, with each distinct piece of text encoded once per task.

Encoding a piece costs far more than looking it up, and most words of a
corpus repeat. Texts are therefore cut where the tokenizer cuts them anyway,
so that the ids of the pieces, one after the other, are the ids of the text.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as the tokenizers' patterns see it (Unicode White_Space).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or a run of white space up to the next word's own space.
SPACED_WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Bytes of Latin words: 1 letter, 2 digit, 3 mark, 0 any other. With no other first byte than 0xC3, those from 0x80 belong to Latin-1 letters.
LATIN_BYTES = np.array([1 if chr(b).isalpha() and b < 128 or 128 <= b < 192 or b == 0xC3 else 2 if 48 <= b < 58 else 3 if 32 < b < 127 and b != 39 else 0
                        for b in range(256)], np.uint8)
LONGEST_WORD = 200  # bytes; longer ones are left to the library, whose time grows less with their length
PIECES_KEPT = 1_000_000
CHARACTERS_PER_CALL = 8_000_000  # texts whose words are looked up together; a longer text is taken alone


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write visible bytes as themselves and number the others from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + hidden.index(b)) for b in hidden}


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    hidden = _byte_letters()
    return {hidden.get(b, chr(b)): b for b in range(256)}


@lru_cache(maxsize=2)
def _word_merger(path: str):
    """The byte pairs of a vocabulary with ``</w>`` at word ends, for words that a space ends; and the size of each token."""
    import tiktoken
    from tokenizers import Tokenizer

    letters = byte_of_letter()
    spelled = {}
    for token, i in Tokenizer.from_file(path).get_vocab(with_added_tokens=False).items():
        raw = bytes(letters[c] for c in token.removesuffix("</w>"))
        if raw != b" ":  # white space is never part of a word
            spelled[raw + b" " * token.endswith("</w>")] = i
        elif not token.endswith("</w>"):
            spelled[raw] = i
    sizes = np.zeros(max(spelled.values()) + 1, np.int64)
    sizes[list(spelled.values())] = list(map(len, spelled))
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", special_tokens={}, mergeable_ranks=spelled), sizes


class PieceEncoder:
    """Little-endian 32-bit token ids of texts under one tokenizer file.

    ``keeps_space``: the tokenizer joins a space to the word after it;
    otherwise it drops white space, lower-cases letters, ends words with
    ``</w>`` and numbers its tokens in the order of its merges. Strings of special
    tokens inside a text become those tokens, as the library does by default.
    """

    def __init__(self, path: str, keeps_space: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special_tokens = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(map(re.escape, self.special_tokens)) or '(?!)'})")
        self.keeps_space = keeps_space
        self.known: dict[str, bytes] = {}
        self.merger, self.sizes = (None, None) if keeps_space else _word_merger(path)

    def pieces(self, text: str) -> list[str]:
        if self.special.search(text):  # the library takes special tokens out first and cuts what lies between them
            return [piece for at, part in enumerate(self.special.split(text)) for piece in ([part] if at % 2 else SPACED_WORD.findall(part))]
        return SPACED_WORD.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.keeps_space:
            sizes, out, first = list(accumulate(map(len, texts))), [], 0
            while first < len(texts):
                before = sizes[first - 1] if first else 0
                end = max(first + 1, bisect_right(sizes, before + CHARACTERS_PER_CALL))
                out += self._encode_words(texts[first:end])
                first = end
            return out
        out = []
        for start in range(0, len(texts), 256):
            cut = [self.pieces(text) for text in texts[start:start + 256]]
            if len(self.known) > PIECES_KEPT:
                self.known.clear()
            new = list(set().union(*cut) - self.known.keys())
            for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[piece] = array("I", found.ids).tobytes()
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        return out

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        """Ids of texts whose white space is dropped: each distinct word is encoded once."""
        cut = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        words = cut.flatten().dictionary_encode()
        ids, starts, sizes = self._ids_of_words(words.dictionary)
        places = words.indices.to_numpy()
        sizes = sizes[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        found = np.repeat(starts[places] - ends[:-1], sizes)
        found += np.arange(len(found))
        raw, borders = ids[found].tobytes(), (4 * ends[cut.offsets.to_numpy()]).tolist()
        return [raw[start:end] for start, end in zip(borders, borders[1:])]

    def _ids_of_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's ids start and how many they are."""
        latin = _is_latin(words)
        for token in self.special_tokens:
            latin &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        merged, sizes = self._merged(words.filter(pa.array(latin)))
        others = words.filter(pa.array(~latin)).to_pylist()
        others = [found.ids for found in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        counts = np.empty(len(words), np.int64)
        counts[latin], counts[~latin] = sizes, list(map(len, others))
        starts = np.empty(len(words), np.int64)
        starts[latin] = np.cumsum(sizes) - sizes
        starts[~latin] = len(merged) + np.cumsum(counts[~latin]) - counts[~latin]
        return np.concatenate([merged, np.fromiter(chain.from_iterable(others), "<u4")]), starts, counts

    def _merged(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of Latin words without special tokens, merged in one call, and how many each word has."""
        if not len(words):
            return np.empty(0, "<u4"), np.empty(0, np.int64)
        letters, ends = _bytes_of(words)
        kinds = LATIN_BYTES[letters]
        small = letters + 32 * ((letters >= 65) & (letters <= 90) | (letters >= 0x80) & (letters < 0x9F)).astype(np.uint8)
        closed = kinds == 2  # a part ends after each digit, where letters meet marks or digits, and with the word
        closed[:-1] |= kinds[1:] != kinds[:-1]
        closed[ends - 1] = True
        after = np.cumsum(closed)
        parts = np.full(len(letters) + after[-1], 32, np.uint8)
        parts[np.arange(len(letters)) + after - closed] = small
        ids = self.merger.encode_to_numpy(parts.tobytes().decode()).astype("<u4")
        return ids, np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), ends + after[ends - 1], "right"), prepend=0)


def _bytes_of(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes, one after the other, and where each word ends."""
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "")[0].as_py()
    return np.frombuffer(joined.encode(), np.uint8), np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64)


def _is_latin(words: pa.StringArray) -> np.ndarray:
    """Which words are short and have only visible ASCII without apostrophes and Latin-1 letters."""
    letters, ends = _bytes_of(words)
    other = LATIN_BYTES[letters] == 0
    other[1:] |= (letters[:-1] == 0xC3) & ((letters[1:] == 0x97) | (letters[1:] == 0xB7))  # the signs for times and divided by
    others = np.concatenate([[0], np.cumsum(other)])
    sizes = np.diff(ends, prepend=0)
    return (others[ends] == others[ends - sizes]) & (sizes > 0) & (sizes <= LONGEST_WORD)
