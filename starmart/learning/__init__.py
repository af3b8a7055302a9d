"""Models trained on rental history: customer preferences, late returns and demand."""
