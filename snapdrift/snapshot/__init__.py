"""Maintain each server's snapshot of exported files and track its history."""
