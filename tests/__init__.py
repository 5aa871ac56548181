"""Test suite for feedtide."""
