"""Token ids against the reference libraries, and exact round trips."""

import base64
import os
import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillroll.llm.byte_bpe import ByteBpe, decode_documents, encode_documents, read_ranks
from tillroll.llm.token_files import (SequenceFile, TOKENIZER_FILE, read_token_files,
                                      token_file_checksums, write_token_files)

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS = read_ranks()
CODEC = ByteBpe(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
    base64.b64decode(t): int(r) for t, r in map(bytes.split, RANKS.splitlines())})
ODD = ["", None, " ", "a", "  two  spaces ", "it's\n\n don't", "é日本 語　x", "word." * 300, "z" * 5000,
       "áb <|endoftext|>", "same", "same", "tail \n"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(" \n\t'sdtmaAé1٣,.! 　日"), max_size=30), max_size=5))
def test_ids_equal_the_library(texts):
    ids, bounds = CODEC.encode([t.encode() for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [
        LIBRARY.encode_ordinary(t) for t in texts]


def test_round_trip_keeps_other_columns(spark):
    docs = spark.createDataFrame([(i, t, [i]) for i, t in enumerate(ODD)], "doc_id long, text string, decoded array<int>")
    tokens = encode_documents(docs, RANKS)
    assert tokens.columns == ["doc_id", "decoded", "token_ids"]
    got = {r.doc_id: r for r in decode_documents(tokens, RANKS).collect()}
    assert [got[i].decoded.decode() for i in range(len(ODD))] == [t or "" for t in ODD]
    assert got[7].token_ids == LIBRARY.encode_ordinary(ODD[7])


def test_token_files_hold_the_library_ids(spark, scratch_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        text = file.read()
    library = Tokenizer.from_str(text)
    library.encode_special_tokens = True
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    files = write_token_files(docs.repartition(3), text, scratch_dir, end_id=1, length=16)
    wanted, start = {}, 0
    for i, t in enumerate(ODD):
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        wanted[3 * i] = (start, ids)
        start += len(ids)
    assert {r.doc_id: (r.start, r.token_ids) for r in read_token_files(files, scratch_dir).collect()} == wanted
    assert {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_file_checksums(files, scratch_dir).collect()} == {
        k: (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for k, (_, ids) in wanted.items()}
    first = files.orderBy("start").first()
    ids, mask = SequenceFile(scratch_dir, first.name).sequence(0)
    assert len(ids) == len(mask) == 16 and mask.all()
    assert ids.tolist() == [x for _, own in wanted.values() for x in own][:16]


def test_no_documents_make_no_files(spark, scratch_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        files = write_token_files(spark.createDataFrame([], "doc_id long, text string"), file.read(), scratch_dir, 1)
    assert read_token_files(files, scratch_dir).count() == 0
