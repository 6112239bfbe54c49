"""Tests that run each job on a few rows and compare against hand-calculated results."""
