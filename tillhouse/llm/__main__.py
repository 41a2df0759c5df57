"""Run the text operators as ``python -m tillhouse.llm``."""

from tillhouse.llm.cli import main

if __name__ == "__main__":
    main()
