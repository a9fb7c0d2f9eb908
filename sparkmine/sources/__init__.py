"""Readers that turn raw tables into the clean inputs the operators expect."""
