"""Runnable jobs: each reads one data set folder and returns or writes results."""
