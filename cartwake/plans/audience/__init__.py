"""Audience analytics: user profiles, user counts and retention."""
