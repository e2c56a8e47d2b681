"""Brute-force versions of jobs that SQL cannot state, in plain Python over the Parquet files."""

from __future__ import annotations

import hashlib
import io
import os

import tarfile
import zipfile

import numpy as np
import pyarrow.parquet as pq

from pngs import decode_png as decode

ROOT = "s3a://vision-stage-22/tenclass/"
EXTS = {"jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp"}


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def parse(path):
    if not path.startswith(ROOT):
        return None
    parts = path[len(ROOT):].split("/")
    if len(parts) != 3 or parts[0] not in ("train", "val") or not parts[1] or not parts[2]:
        return None
    return parts


def samples(folder):
    out = []
    for r in table(folder, "image_files"):
        p = parse(r["path"])
        if p and "." in p[2] and p[2].rsplit(".", 1)[1].lower() in EXTS:
            out.append(dict(r, split=p[0], class_name=p[1], file_name=p[2]))
    return out


def vocab(folder):
    classes = sorted({s["class_name"] for s in samples(folder) if s["split"] == "train"})
    return {c: i for i, c in enumerate(classes)}


def quarantine(folder):
    out = {}
    for r in table(folder, "image_files"):
        p = parse(r["path"])
        if p is None:
            st = "no_class_folder"
        elif not ("." in p[2] and p[2].rsplit(".", 1)[1].lower() in EXTS):
            st = "bad_extension"
        elif r["size"] == 0:
            st = "empty"
        else:
            d = decode(r["content"])
            st = "undecodable" if d is None else ("converted" if d[3] else "ok")
        out[r["file_id"]] = st
    return out


def decoded(folder, split=None):
    out = {}
    for s in samples(folder):
        if split and s["split"] != split:
            continue
        d = decode(s["content"])
        if d is not None:
            out[s["file_id"]] = (s, d[2])
    return out


def feature_rows(folder, split):
    labels = vocab(folder)
    lab = {s["file_id"]: labels.get(s["class_name"]) for s in samples(folder) if s["split"] == split}
    best = {}
    for r in table(folder, "image_features"):
        if r["backbone"] != "rn50-frozen-a":
            continue
        best.setdefault(r["file_id"], []).append(r)
    X, y = [], []
    for fid, rows in sorted(best.items()):
        t = max(r["computed_at"] for r in rows)
        tied = [r for r in rows if r["computed_at"] == t]
        feats = [r["features"] for r in tied]
        if any(f is None for f in feats) or any(f != feats[0] for f in feats[1:]):
            continue
        f = feats[0]
        if fid not in lab or lab[fid] is None or not all(v is not None and np.isfinite(v) for v in f):
            continue
        X.append([float(v) for v in f])
        y.append(lab[fid])
    return np.array(X), np.array(y, dtype=int)


def archive_members(folder):
    out = {}
    for r in table(folder, "dataset_archives"):
        uri, data = r["uri"].lower(), r["content"]
        fmt = "zip" if uri.endswith(".zip") else "tar.gz" if uri.endswith((".tar.gz", ".tgz")) else \
            "tar" if uri.endswith(".tar") else None
        entries = None
        try:
            if fmt == "zip":
                z = zipfile.ZipFile(io.BytesIO(data))
                entries = [(i.filename, i.filename.endswith("/"), z.read(i)) for i in z.infolist()]
            elif fmt:
                t = tarfile.open(fileobj=io.BytesIO(data), mode="r:gz" if fmt == "tar.gz" else "r:")
                entries = []
                for m in t:
                    body = b"" if m.isdir() else t.extractfile(m).read()
                    entries.append((m.name, m.isdir(), body))
        except Exception:
            entries = None
        out[r["archive_id"]] = (fmt, entries)
    return out


def accepted(entries):
    acc = {}
    n_rej = 0
    for name, is_dir, body in entries:
        if name.startswith("/") or ".." in name.split("/"):
            n_rej += 1
            continue
        acc.setdefault(name.rstrip("/"), []).append((is_dir, body))
    return acc, n_rej


def md5(b):
    return hashlib.md5(b).hexdigest()


