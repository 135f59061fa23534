from casemart.cli import main

main()
