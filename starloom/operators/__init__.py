"""Schema-independent building blocks of a dimensional model, as DataFrame functions."""
