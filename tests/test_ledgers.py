"""Stored ledgers of repeated syncs, and names of files in object stores."""

import os

import pyarrow.fs as pafs
from skiff.sources.files import filesystem_for, uri_prefix


def test_names_in_object_stores():
    for scheme in ("s3", "s3a", "s3n"):
        store, path = filesystem_for(f"{scheme}://bucket/a folder/100%/x%20y.txt")
        assert isinstance(store, pafs.S3FileSystem) and path == "bucket/a folder/100%/x%20y.txt"
        assert uri_prefix(f"{scheme}://bucket/a folder") + path == f"{scheme}://bucket/a folder/100%/x%20y.txt"
    assert filesystem_for("s3a://bucket/")[1] == "bucket"
