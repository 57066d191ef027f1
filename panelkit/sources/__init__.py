"""Readers and writers for delivered files, ledgers and exports."""
