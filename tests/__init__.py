"""Tests of the pulsekit reports."""
