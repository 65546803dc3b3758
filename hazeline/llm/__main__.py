from hazeline import llm
from hazeline.cli import main

if __name__ == "__main__":
    main(packages=[llm])
