"""Tests for botwatch. All addresses, requests and malformed lines they generate are synthetic."""
