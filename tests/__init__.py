"""Tests for mailsift. All test mail is synthetic."""
