"""Texts and pages that are rare but come up in any crawl.  All are made up for the tests."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest

from labcdc.llm import packing, pages


def test_control_tokens_in_texts():
    """Characters that spell a control token are that token, as in the tokenizer that the ids belong to."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    encoder = packing.TokenBytes(f"{folder}/byte_bpe_50k.tiktoken")
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext|>  x ", "plain  text ", "", "<|endoftext|", "é<|endoftext|>\n"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


SENTENCE = "This is the text of an article that a reader would want to keep, with enough words to be found."


@pytest.mark.parametrize("style", ["display:none", "color: red; DISPLAY : none;", "visibility: hidden"])
def test_text_that_no_reader_sees(style):
    page = f'<body><div><p>{SENTENCE}</p><p style="{style}">{SENTENCE} Hidden.</p><p style="color:red">{SENTENCE} Seen.</p></div></body>'
    assert pages.main_text(page) == f"{SENTENCE}\n{SENTENCE} Seen."


def test_many_tags_that_are_never_closed():
    page = f"<body><div><p>{SENTENCE}</p>" + "<font><b>word " * 50_000
    begin = time.process_time()
    assert pages.main_text(page).startswith(SENTENCE)
    assert time.process_time() - begin < 20
