"""Fixtures for the library tests, defined in support.py."""

from __future__ import annotations

from support import data_root, odd_dir, scratch_dir, sf_mid, sf_small, spark

__all__ = ["data_root", "odd_dir", "scratch_dir", "sf_mid", "sf_small", "spark"]
