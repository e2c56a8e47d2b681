"""Listing, reading, copying, syncing, fanning out, moving and removing real trees in a
temporary folder the test builds."""

import hashlib
import os

import pytest
from skiff.sources.files import list_tree, read_text_files


def build_tree(base):
    """Made-up files: plain, empty, hidden, marker, CRLF, odd names and an empty directory."""
    files = {
        "a/b/one.txt": b"one\n",
        "a/two.txt": b"line1\r\nline2\r\n",
        "a/cr.txt": b"x\ry\r",
        "zero.bin": b"",
        "_SUCCESS": b"",
        ".hidden": b"secret-free placeholder",
        "sp ace %/n\xc3\xa9e.txt".encode().decode(): "héllo wörld".encode(),
        "a/b/c/deep.txt": b"deep" * 1000,
    }
    for rel, body in files.items():
        p = os.path.join(base, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(body)
    os.makedirs(os.path.join(base, "empty", "inner"), exist_ok=True)
    return files


def digest_tree(base):
    out = {}
    for d, _, fs in os.walk(base):
        for f in fs:
            p = os.path.join(d, f)
            with open(p, "rb") as fh:
                out[os.path.relpath(p, base)] = hashlib.md5(fh.read()).hexdigest()
    return out


def test_list_tree_keeps_everything(spark, scratch):
    src = os.path.join(scratch, "src")
    files = build_tree(src)
    m = {r.rel_path: r for r in list_tree(spark, "file:" + src).collect()}
    for rel, body in files.items():
        assert m[rel].size == len(body) and not m[rel].is_dir
    assert m["empty/"].is_dir and m["empty/inner/"].is_dir and m["empty/inner/"].depth == 1
    assert m["a/b/c/deep.txt"].depth == 3
    with pytest.raises(FileNotFoundError):
        list_tree(spark, "file:" + os.path.join(scratch, "missing"))


def test_read_text_files_normalises_line_breaks(spark, scratch):
    src = os.path.join(scratch, "txt")
    build_tree(src)
    got = {r.rel_path: r.text for r in read_text_files(spark, "file:" + src).collect()}
    assert got["a/two.txt"] == "line1\nline2"
    assert got["a/cr.txt"] == "x\ny"
    assert got["a/b/one.txt"] == "one"
    assert got["zero.bin"] == ""
