from casemart.llm.cli import main

main()
