"""DataFrame operators over a :class:`loanbook.sources.book.LoanBook`."""
