"""Operators that prepare text, pages, vectors and chats for training language models."""
